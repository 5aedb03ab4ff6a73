from varloom.cli import main

main()

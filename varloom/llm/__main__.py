from varloom.cli import discover_jobs, main
from varloom.llm import queries

main(jobs=discover_jobs([queries]))

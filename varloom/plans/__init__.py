"""The annotation run, its single steps, and the upkeep of its stored results.

A job takes a session, the folder of its input tables and, if it writes, an output folder. Where
its result can be stated in plain SQL, a ``.sql`` file of the same name lies beside it, and the
tests hold the job to that statement.
"""

"""Jobs on the tables of a whole fleet.

Every job is a function of a session and the folder of the tables, and returns a DataFrame. A job
that stores anything also takes a ``work_dir`` for its tables and checkpoints: run again on the same
one it carries on or repeats nothing, and without one it starts afresh in the shared checkpoint
folder. The ``.sql`` files beside the jobs state their results for an independent engine.
"""

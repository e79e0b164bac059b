"""Structured Streaming versions of the archive jobs.

Each job reads a table folder (or file) as a file stream, keeps its
progress in a checkpoint folder so a restart neither loses nor repeats
input, and writes its result under an output folder.  ``run_once`` drives
a job with ``availableNow`` so everything present is processed and the
query stops.
"""

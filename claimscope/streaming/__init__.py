"""Streaming jobs that incrementally update stored tables as notices and revisions arrive.

They take the same arguments as the batch jobs, plus a ``Pace``, and return the stored table. By default a
job processes all available data and stops. Rerunning it with the same ``output_dir`` resumes from its checkpoint,
even after a crash, without losing or duplicating rows.

None of the jobs uses a watermark. Claims are reported and revised weeks late, and late data must be included, so
the result never depends on arrival order or micro-batch boundaries.
"""

"""Streaming jobs. Each processes all available input files, then returns the table it maintains.

When rerun with the same ``output_dir``, a job resumes where it stopped. No job uses a watermark, because replies can
arrive days late and must still be processed.
"""

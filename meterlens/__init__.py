"""meterlens: Spark jobs for cumulative power-plant meter readings and energy-market series.

The library is a set of ``DataFrame -> DataFrame`` functions (``meterlens.operators``),
readers and writers for landed files and tables (``meterlens.sources``), column
expressions (``meterlens.functions``), table-level jobs that read a folder of landed
tables and return a result (``meterlens.plans``) and Structured Streaming jobs
(``meterlens.streaming``).
"""

from meterlens.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]

"""tidepool: keyed event-stream analytics on Spark DataFrames.

The library turns raw landed inputs (text lines, car telemetry lines, socket
tick lines, message-topic envelopes, database changelogs and keyed load
records) into word counts, keyed time / count / session windows, windowed
joins, distance-triggered top-speed reports, watermark and late-data audits,
and resumable deliveries to files, topics and tables.

Layout:

* ``tidepool.functions`` -- Column expressions: tokenizers, record parsers,
  time helpers and renderers.  Everything stays inside the JVM.
* ``tidepool.sources`` -- table loaders, landed-file and topic readers and the
  sinks (text folders, topic folders, upsert tables, exactly-once publishing).
* ``tidepool.operators`` -- ``DataFrame -> DataFrame`` operators: grouped and
  running aggregates, count / time / session windows, the windowed join,
  event-time audits, trigger-driven top-speed and sketches.
* ``tidepool.streaming`` -- Structured Streaming forms of the stateful
  operators and a runner for bounded (``availableNow``) stream jobs.
* ``tidepool.plans`` -- the end-to-end jobs, one function per report, each
  taking ``(spark, base_dir)`` and returning a DataFrame.
"""

from tidepool.session import build_session, job_folder, run_folder, work_root

__all__ = ["build_session", "job_folder", "run_folder", "work_root"]

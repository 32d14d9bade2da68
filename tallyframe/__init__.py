"""tallyframe: batch and streaming analytics over messy text, retail, review,
timetable and taxi data, written as Spark DataFrame jobs.

Layout:

* ``sources``   – table readers, text/JSON record parsing, report sinks, loaders
* ``functions`` – column expressions (number, date, time, HTML, word parsing)
* ``operators`` – reusable DataFrame operators (top-k, exact ranks, modes,
  lookups, sketches, graph iterations)
* ``plans``     – the analyses, one function per result, plus ``*_job``
  wrappers that read a folder of tables
* ``streaming`` – Structured Streaming versions of the incremental analyses
"""

__version__ = "0.1.0"

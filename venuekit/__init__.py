"""venuekit: Spark jobs that turn dirty delimited venue feeds into typed rooms,
nested JSON documents and load-ready files, plus a parse-and-embed job for
source documents.

Layout:
    functions/  Column -> Column rules (text cleaning, lenient casts, dates)
    operators/  DataFrame -> DataFrame steps that compose with ``df.transform``
    sources/    table, delimited-file and scratch-folder helpers
    plans/      complete jobs over a folder of landed tables
    streaming/  file- and table-driven incremental jobs with checkpoints
"""

__version__ = "0.1.0"

"""Knowledge extraction from web crawls, as Spark DataFrame jobs.

The package turns web-archive records into visible text, sentences, tokens and
entity mentions; links mentions to a knowledge base by BM25 label search;
extracts subject-object relations from dependency parses; and scores links
against gold annotations.

Layout:

* ``functions`` - column expressions shared by the operators (whitespace,
  header values, entity references, Python literal decoding).
* ``sources`` - readers and writers: archive records, text line files with
  their file order, TSV annotations and label files.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - named jobs over a folder of tables, composed from operators.
* ``streaming`` - Structured Streaming versions of the record and link jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

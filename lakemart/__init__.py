"""lakemart: data marts, file and topic pipelines, and stream scoring on Apache Spark.

Every job is a composition of DataFrame transformations: sources in
``lakemart.sources``, sinks in ``lakemart.sinks``, reusable relational
operators in ``lakemart.operators``, column expressions in
``lakemart.functions``, streaming jobs in ``lakemart.streaming`` and the
end-to-end jobs (marts, reports, archives, training) in ``lakemart.plans``.
"""

__version__ = "0.1.0"

"""vulnscope: find which known exploited vulnerabilities affect which devices, as Spark jobs.

The package reads a catalogue of known exploited vulnerabilities (KEVs), CVE details and
software inventories, joins installed application versions to the catalogue's affected
version ranges, and builds match history, dashboard tables, health reports and alert
payloads from the result. Every job is a lazy DataFrame plan; nothing is collected to the
Spark driver.

Layout:

- ``functions``: column expressions (title and product keys, version parsing, text cells).
- ``sources``: readers and writers for tables, exports and landed feed files.
- ``operators``: DataFrame-to-DataFrame building blocks (ranges, correlation, reports).
- ``plans``: the named queries, each a function of ``(spark, tables_dir)``, and run jobs.
- ``streaming``: incremental correlation and feed validation as Structured Streaming jobs.
"""

__version__ = "0.1.0"

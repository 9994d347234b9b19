"""caseflow: Spark jobs for citizen case records.

Case records (complaints, requests, suggestions, praise and reports sent to public
agencies) land as CSV files. caseflow loads them into a raw layer, cleans them into a
trusted layer, builds a star schema over them and answers dashboard counts, rankings,
profiles and audits of the landing area. Every job is a DataFrame, SQL or Structured
Streaming plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"

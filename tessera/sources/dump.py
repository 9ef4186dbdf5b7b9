"""Wiki XML dump source.

``spark.read.xml`` reads one file in a single task. Reading the same file as text records that
end at ``</page>`` lets Hadoop split plain and bz2 files across many tasks; each record is then
cut back to its ``<page>`` element and parsed with the declared schema. This relies on page
text being entity-escaped, which the dump format guarantees, so ``</page>`` never occurs inside
a page's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import DUMP_PAGE_DDL

_XML_OPTIONS = {
    # keep text exactly as written; the parser would otherwise trim it
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}


def read_dump(spark: SparkSession, path: str, schema: str = DUMP_PAGE_DDL) -> DataFrame:
    """One typed row per ``<page>`` element of a plain or bz2 wiki XML dump (file, folder or glob).

    The dump header (``<mediawiki>``, ``<siteinfo>``) and trailer are skipped because only
    records holding a ``<page>`` start tag are kept.
    """
    records = spark.read.option("lineSep", "</page>").text(path)
    start = F.instr("value", "<page>")
    pages = records.where(start > 0).select(
        F.concat(F.expr("substr(value, instr(value, '<page>'))"), F.lit("</page>")).alias("xml")
    )
    parsed = pages.select(F.from_xml("xml", schema, _XML_OPTIONS).alias("page")).select("page.*")
    if "revision" in parsed.columns:
        # a page element without revision elements lists no revisions
        parsed = parsed.withColumn("revision", F.coalesce("revision", F.array().cast(parsed.schema["revision"].dataType)))
    return parsed

"""SKUs that the feeds spell differently, and the spelling to settle on.

Systems pad SKUs with zeros, spreadsheets drop them, and copied cells bring white space along,
so that joins between feeds lose rows without a word. Two texts mean the same SKU if they are
equal without white space, leading zeros and case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean
from sparkfeeds.operators.columns import quoted

#: All Unicode white space.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{85}\p{Z}]"


def sku_identity(text: Column) -> Column:
    """What all spellings of an SKU have in common; empty if a text names none."""
    return F.regexp_replace(F.upper(F.regexp_replace(text, WHITE_SPACE, "")), "^0+", "")


def sku_spelling_repair(master: DataFrame, orders: DataFrame, forecast: DataFrame, remap: DataFrame) -> DataFrame:
    """(spelling, sku, occurrences) of every text that isn't the most frequent spelling of its SKU.

    On a tie the smallest text by code point is right. All exports count, an order line that was
    delivered twice once.
    """
    texts = [
        master.select(clean("mp_sku").alias("spelling")),
        orders.select("source_file", "line_no", clean("product_number").alias("spelling")).distinct().select("spelling"),
        forecast.select(clean("LEVEL1").alias("spelling")),
        remap.select(clean("mprep_sku_src").alias("spelling")),
        remap.select(clean("mprep_sku_target").alias("spelling")),
    ]
    # Counted per feed first, so that a frequent SKU is a few rows from here on.
    counts = [t.groupBy("spelling").agg(F.count(F.lit(1)).alias("n")) for t in texts]
    spellings = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("spelling")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn("identity", sku_identity(F.col("spelling")))
        .where("identity != ''")
    )
    right = F.min(F.struct(-F.col("occurrences"), "spelling")).over(Window.partitionBy("identity"))["spelling"]
    return spellings.select("spelling", right.alias("sku"), "occurrences").where("spelling != sku")


def with_right_skus(df: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """``df`` with the column's SKUs cleaned and spelt as ``sku_spelling_repair`` found right."""
    right = repairs.select(F.col("spelling").alias("__spelling"), F.col("sku").alias("__sku"))
    text = clean(quoted(column))
    return df.join(right, text == F.col("__spelling"), "left").select(
        *((F.coalesce("__sku", text) if c == column else quoted(c)).alias(c) for c in df.columns)
    )


# Reference SQL (DuckDB, feed tables as views) restating the result above.

_C = sql_text.clean
SKU_SPELLING_REPAIR_SQL = f"""
WITH texts AS (
  SELECT {_C('mp_sku')} AS spelling FROM sku_master_feed
  UNION ALL SELECT s FROM (SELECT DISTINCT source_file, line_no, {_C('product_number')} AS s FROM open_order_feed)
  UNION ALL SELECT {_C('LEVEL1')} FROM forecast_feed
  UNION ALL SELECT {_C('mprep_sku_src')} FROM remap_feed
  UNION ALL SELECT {_C('mprep_sku_target')} FROM remap_feed
),
counted AS (
  SELECT spelling, count(*) AS occurrences,
         ltrim(upper(regexp_replace(spelling, '{WHITE_SPACE}', '', 'g')), '0') AS identity
  FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT spelling, first_value(spelling) OVER (PARTITION BY identity ORDER BY occurrences DESC, spelling) AS sku, occurrences
FROM counted WHERE identity <> '' QUALIFY sku <> spelling
"""

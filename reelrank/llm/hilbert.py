"""Shards that hold documents with similar metadata.

Each metadata dimension is cut at its quantiles.  The cells of the resulting grid are
put in the order of a Hilbert curve, which never leaves a region before its neighbours
are done, and the rows in that order are cut into runs of equal length.  A filter on
any of the dimensions then matches the value ranges of few shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

SHARDS = 16
LEVELS = 4  # bits per dimension
#: Rows of a cell that one task numbers.
GROUP_ROWS = 500_000


def text_cuts(df: DataFrame, name: str) -> list[str]:
    """Texts that cut the column into runs of about as many rows, from Spark's range partitioning of whole values."""
    values = df.select(F.col(name).alias("value")).where("value IS NOT NULL").repartitionByRange(1 << LEVELS, "value")
    last = values.groupBy(F.spark_partition_id()).agg(F.max("value").alias("value"))
    return sorted({r.value for r in last.collect()})[:-1]  # at most one row for each range


def quantised(df: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension's place among its quantiles, 0 for null."""
    kinds = dict(df.dtypes)
    numbers = [d for d in dimensions if kinds[d] != "string"]
    shares = [i / (1 << LEVELS) for i in range(1, 1 << LEVELS)]
    found = df.agg(F.lit(0), *[F.percentile_approx(F.col(n).cast("double"), shares, 1000).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    places = []
    for d in dimensions:
        cuts = text_cuts(df, d) if kinds[d] == "string" else sorted(set(found[f"q{numbers.index(d)}"] or []))
        above = [F.coalesce((F.col(d) > F.lit(cut)), F.lit(False)).cast("int") for cut in cuts]
        places.append(sum(above, F.lit(0)))
    return places


def hilbert_index(place: Column, dimensions: int) -> Column:
    """Place on the Hilbert curve of a cell, given as an array with one coordinate per dimension."""
    top, last = 1 << (LEVELS - 1), dimensions - 1
    # Undo the turns of the sub-cubes from the largest to the smallest.
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(LEVELS - 1, 0, -1) for i in range(dimensions)])

    def turn(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        low, own = q - 1, F.get(x, i)
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.when(own.bitwiseAND(q) != 0, F.transform(x, lambda v, k: F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))).otherwise(
            F.transform(x, lambda v, k: F.when((k == 0) | (k == i), F.when(i == 0, v).otherwise(v.bitwiseXOR(swap))).otherwise(v))
        )

    turned = F.aggregate(steps, place, turn)
    # Gray code over the dimensions, then the bits of all dimensions level by level.
    gray = F.transform(turned, lambda _, k: F.aggregate(F.slice(turned, F.lit(1), k + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))
    flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(LEVELS - 1, 0, -1)]), F.lit(0), lambda t, q: F.when(F.get(gray, F.lit(last)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
    done = F.transform(gray, lambda v: v.bitwiseXOR(flips))
    bits = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i")) for b in range(top.bit_length() - 1, -1, -1) for i in range(dimensions)])
    return F.aggregate(bits, F.lit(0), lambda a, s: a * 2 + F.call_function("shiftright", F.get(done, s["i"]), s["b"]).bitwiseAND(1))


def hilbert_shards(df: DataFrame, dimensions: list[str], id_column: str, shards: int = SHARDS) -> DataFrame:
    """All rows with ``shard`` and ``slot``, the place in the shard; shard sizes differ by one row at most.

    Rows of one cell follow one another by a hash of their id.  Null values sort before
    all others.  The result has the columns of ``df`` besides any called ``shard`` or ``slot``.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    place = F.array(*quantised(df, dimensions))
    total = df.count()
    # A crowded cell is numbered in as many groups as its rows might need.
    groups = -(-total // GROUP_ROWS) or 1
    rows = write_and_read(
        df.select(F.struct(*kept).alias("row"), place.alias("cell"), F.pmod(F.xxhash64(id_column), F.lit(64 * groups)).alias("group"), F.xxhash64(*[F.col(c) for c in kept]).alias("tie")), "hilbert-cells"
    )
    sizes = rows.groupBy("cell", "group").count()
    cells = sizes.groupBy("cell").agg(F.sum("count").alias("n")).withColumn("at", hilbert_index(F.col("cell"), len(dimensions)))
    # One row per cell of the grid, however many documents there are.
    before = lambda *key: Window.partitionBy(*key[:-1]).orderBy(key[-1]).rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = cells.select("cell", F.coalesce(F.sum("n").over(before("at")), F.lit(0)).alias("cell_start"))
    group_starts = sizes.select("cell", "group", F.coalesce(F.sum("count").over(before("cell", "group")), F.lit(0)).alias("group_start"))
    starts = group_starts.join(cell_starts, "cell").select("cell", "group", (F.col("cell_start") + F.col("group_start")).alias("start"))
    own = F.row_number().over(Window.partitionBy("cell", "group").orderBy(f"row.{id_column}", "tie")) - 1
    numbered = rows.withColumn("own", own).join(starts, ["cell", "group"]).select("row.*", (F.col("start") + F.col("own")).alias("slot"))
    shard = F.floor(F.col("slot") * shards / F.lit(max(1, total))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards).cast("long")
    return numbered.withColumn("shard", shard).withColumn("slot", F.col("slot") - first)


def write_shards(df: DataFrame, dimensions: list[str], id_column: str, path: str, shards: int = SHARDS) -> None:
    """Write the rows as Parquet files of one shard each, in the order of the curve.

    Parquet keeps the least and greatest value of each file, so readers that filter on a
    dimension open only the files of shards that can hold a match.
    """
    dealt = hilbert_shards(df, dimensions, id_column, shards)
    dealt.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, near others of its source, language and length."""
    docs = read_table(spark, base, "documents")
    text = F.col("text").cast("binary")
    sized = docs.select("doc_id", "lang", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    dealt = hilbert_shards(sized, ["source", "lang", "size"], "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Remove passages that stood in an earlier document, line by line.

Lines are hashed, and winnowing picks the ones to compare: a group is a line
with as many after it as make up ``shortest`` words, and of all groups that
begin within ``longest - shortest`` words the one with the least hash is a
fingerprint. Two copies of a passage of ``longest`` words or more thus share a
fingerprint, and what is shorter than ``shortest`` words is never touched.
Around each fingerprint the match is extended line by line, both ways, as long
as the same lines stood around it earlier. All repeated lines but the first are
removed; first means the smallest document id, then the first line.

Equal groups meet in an aggregate that keeps their first place only, so a
passage that a third of all documents share costs no more than any other.

Blank lines stay unless all others go. Documents without text stay as they are.
Repeated rows count as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fgledger.llm.columns import unused

SHORTEST, LONGEST = 40, 50
KEY = ("doc_id", "version")


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with words of all documents: hash, number of words, and words before them."""
    content = F.trim(F.regexp_replace("content", r"[\t\r\x0B\f ]+", " "))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
             .select(*KEY, "line", content.alias("content")).where("content != ''")
             .select(*KEY, "line", F.xxhash64("content").alias("hash"),
                     (F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1).alias("words")))
    # Repeated rows give each line twice.
    lines = lines.repartition(*KEY).groupBy(*KEY, "line").agg(F.min("hash").alias("hash"), F.min("words").alias("words"))
    return lines.withColumn("at", F.sum("words").over(Window.partitionBy(*KEY).orderBy("line")) - F.col("words"))


def _fingerprints(lines: DataFrame, shortest: int, longest: int) -> DataFrame:
    """The groups that winnowing picks, with the lines around them."""
    near = lambda a, b: Window.partitionBy(*KEY).orderBy("at").rangeBetween(a, b)
    group = near(0, shortest - 1)
    groups = (lines.withColumn("own", F.collect_list("hash").over(group))
              .withColumn("last", F.max("line").over(group))
              .withColumn("whole", F.sum("words").over(group) >= shortest)
              .withColumn("group", F.xxhash64("own")))
    least = F.min(F.when(F.col("whole"), F.struct("group", "line"))).over(near(0, longest - shortest))
    picked = groups.withColumn("least", least["line"]).withColumn("picked", F.collect_set("least").over(near(shortest - longest, 0)))
    lines_in = lambda window: F.collect_list(F.struct("hash", "line")).over(window)
    # What follows is measured from the end of the group, whose last line can be of any length.
    picked = (picked.withColumn("before", lines_in(near(-longest, -1))).withColumn("after", lines_in(near(0, longest - 1)))
              .withColumn("after", F.lead("after").over(Window.partitionBy(*KEY).orderBy("at")))
              .withColumn("after", F.last("after").over(group)))
    return (picked.where(F.col("whole") & F.array_contains("picked", F.col("line")))
            .withColumn("after", F.coalesce("after", F.array().cast("array<struct<hash:bigint,line:int>>")))
            .select(*KEY, "line", "last", "group", "before", "after"))


def _matches(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint alone and with one, two ... lines before or after it, as a hash and the lines it spans."""
    def longer(name: str, side: int, span) -> Column:
        hashes = F.transform(name, lambda x: x["hash"])
        taken = (lambda n: F.slice(hashes, 1, n)) if side > 0 else (lambda n: F.slice(hashes, -n, n))
        counts = F.filter(F.sequence(F.lit(0), F.size(name)), lambda n: n > 0)
        return F.transform(counts, lambda n: F.struct(F.xxhash64("group", F.lit(side), taken(n)).alias("hash"), *span(n)))

    alone = F.array(F.struct(F.xxhash64("group", F.lit(0)).alias("hash"), F.col("line").alias("from"), F.col("last").alias("to")))
    later = longer("after", 1, lambda n: (F.col("line").alias("from"), F.element_at("after", n)["line"].alias("to")))
    sooner = longer("before", -1, lambda n: (F.element_at("before", -n)["line"].alias("from"), F.col("last").alias("to")))
    return fingerprints.select(*KEY, "line", F.inline(F.concat(alone, later, sooner)))


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """For each document that repeats others, its ``doc_id``, the hash of its text (``version``) and the numbers of its repeated lines."""
    matches = _matches(_fingerprints(_lines(docs), shortest, longest))
    place = F.struct("doc_id", "version", "line")
    first = (matches.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("end"))
             .where("first != end").select("hash", "first"))
    return (matches.join(first, "hash").where(place > F.col("first"))
            .groupBy(*KEY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("from", "to"))))).alias("repeated")))


def remove_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """``docs`` without repeated lines, and with their numbers in ``repeated`` (null if there are none).

    A document of which nothing else is left has an empty text.
    """
    doc, version = unused(docs, "of_doc", "of_version")
    found = repeated_lines(docs.select("doc_id", "text"), shortest, longest).withColumnsRenamed({"doc_id": doc, "version": version})
    joined = docs.drop("repeated").join(found, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(version)), "left")
    rest = F.filter(F.split("text", "\n", -1), lambda x, k: ~F.array_contains("repeated", k))
    left = F.when(F.exists(rest, lambda x: x.rlike(r"[^\t\r\x0B\f ]")), F.array_join(rest, "\n")).otherwise("")
    return joined.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(left)).drop(doc, version)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that an earlier document holds, and the numbers of the lines removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"), "repeated", "text")

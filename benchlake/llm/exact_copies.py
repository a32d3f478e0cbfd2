"""Exact duplicates by merging sorted runs of digests in a tree.

Every input partition is a run: its different digests in order, each with the smallest id that has it.
Runs then meet in rounds. In each round a run hands its digests to a few partners by the next bits of
the digest, and gets theirs for its own bits; merging what arrives keeps the smallest id of equal texts.
After the last round a run holds all of its digests from the whole corpus. However many copies a text
has, a run carries it once, so no merge sees more than one row of it from each partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.workspace import reliable_checkpoint

ROWS_IN_RUN = 100_000
WIDEST_MERGE = 8  # bits of the digest that one round sorts out, so at most 256 runs meet


def _merged(runs: DataFrame) -> DataFrame:
    """Merge the runs with the same number: one row for each text, with its first document and their count.

    Rows are combined before they are sent and again on arrival, both times in the order of the digest.
    The digest only orders and routes; texts are equal if their SHA-256 agrees too.
    """
    return runs.groupBy("run", "digest", "sha").agg(F.min("first").alias("first"), F.sum("size").alias("size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    r"""For each document, which of all documents with the same text stays.

    Texts are the same if they are identical once each run of ASCII white space (`[\x20\x09-\x0D]+`) is a
    single space; null counts as an empty text. Returns one row per row of `docs`: the id, `keep_id` (the
    smallest id with that text), `group_size`, `kept`, and `text_sha256` of the text so changed. Exactly
    one row of a group stays, also if ids repeat. A row without an id stays only in a group without any
    id, whose `keep_id` is null.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("text"), F.monotonically_increasing_id().alias("row"))
    prints = reliable_checkpoint(texts.select("id", "row", F.xxhash64("text").alias("digest"), F.unhex(F.sha2("text", 256)).alias("sha")))

    bits = max(2, (prints.count() // ROWS_IN_RUN).bit_length())
    rounds = max(2, -(-bits // WIDEST_MERGE))
    # The upper bits of a row's number are those of its input partition.
    source = F.shiftright("row", 33)
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    own = _merged(prints.select(source.alias("run"), "digest", "sha", first.alias("first"), F.lit(1).cast("long").alias("size")))
    runs = own.withColumn("run", F.col("run").bitwiseAND(F.lit((1 << bits) - 1)))
    for k in range(rounds):
        low, high = bits * k // rounds, bits * (k + 1) // rounds
        mask = F.lit((1 << high) - (1 << low))
        partner = (F.col("run") - F.col("run").bitwiseAND(mask)) + F.col("digest").bitwiseAND(mask)
        runs = _merged(runs.withColumn("run", partner))

    # The answer goes back by run, so that the copies of one text never all meet in a join.
    text = ["digest", "sha"]
    answers = own.select("run", *text).join(runs.select(*text, "first", "size"), text)
    placed = prints.withColumn("run", source).join(answers, ["run", *text])
    return placed.select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )

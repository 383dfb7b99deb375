"""Find equal documents by naming blocks of text with integers.

Every text is cut into blocks of a fixed size. A block's name is a pair of
integers: its 64-bit hash, and its rank in sort order among the different
blocks that have that hash. The rank is 1 unless two blocks collide, so equal
names mean equal blocks, always, and a name depends on the content alone. Then
adjacent names are paired and the pairs named in the same way, level by level,
until each document has one name. Documents are equal exactly if they have the
same number of blocks and the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.common import ascii_lower, read_table, staged

BLOCK_CHARS = 8192


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace ``_items``, an array of structs (hash, *content), by ``_names``, an array of structs (hash, rank).

    Ranks are worked out and joined only if different contents share a hash;
    otherwise every name follows from its own row.
    """
    # Copies are dropped before the shuffle, so a block that many texts share is one row per task.
    distinct = rows.select(F.explode("_items").alias("item")).select("item.*").distinct()
    shared = distinct.groupBy("hash").count().where("count > 1").select("hash")
    if shared.isEmpty():
        first = F.transform("_items", lambda x: F.struct(x["hash"].alias("hash"), F.lit(1).alias("rank")))
        return rows.withColumn("_names", first).drop("_items")

    rows = staged(rows, "colliding")
    ranks = (
        distinct.join(shared, "hash")
        .withColumn("rank", F.row_number().over(Window.partitionBy("hash").orderBy(*content)))
        .where("rank > 1")
    )
    placed = rows.select("_row", F.posexplode("_items").alias("at", "item")).select("_row", "at", "item.*")
    same = [placed[c].eqNullSafe(ranks[c]) for c in ["hash", *content]]
    name = F.struct("at", placed["hash"].alias("hash"), F.coalesce(ranks["rank"], F.lit(1)).alias("rank"))
    names = (
        placed.join(ranks, same, "left")
        .select("_row", name.alias("name"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("name")).alias("_names"))
        .withColumn("_names", F.transform("_names", lambda x: F.struct(x["hash"].alias("hash"), x["rank"].alias("rank"))))
    )
    return rows.drop("_items").join(names, "_row")


def _name_texts(rows: DataFrame, text: Column, block_chars: int, hash_bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows as stored, without ``_text``, and the ``_name`` of each ``_row``: equal exactly for equal texts."""

    def cut(h: Column) -> Column:
        return h if hash_bits == 64 else h.bitwiseAND(F.lit((1 << hash_bits) - 1))

    def item(part: Column) -> Column:
        return F.struct(cut(F.xxhash64(part)).alias("hash"), part.alias("part"))

    def pair(i: Column) -> Column:
        left, right = F.get("_names", 2 * i), F.get("_names", 2 * i + 1)
        names = [left["hash"].alias("a"), left["rank"].alias("b"), right["hash"].alias("c"), right["rank"].alias("d")]
        return F.struct(cut(F.xxhash64(*names)).alias("hash"), *names)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.char_length(text) == 0, F.array(F.lit(""))).otherwise(blocks)
    named = _named(rows.withColumn("_items", F.transform(blocks, item)).drop("_text"), ["part"])
    rows = staged(named.withColumn("_blocks", F.size("_names")), "blocks")

    named = rows.select("_row", "_blocks", "_names")
    count, most = 1, rows.agg(F.max("_blocks")).first()[0] or 1
    while count < most:
        last_pair = F.floor((F.size("_names") - 1) / 2).cast("int")
        # A last name without a neighbour is paired with null.
        pairs = F.transform(F.sequence(F.lit(0), last_pair), pair)
        named = staged(_named(named.withColumn("_items", pairs).drop("_names"), ["a", "b", "c", "d"]), "names")
        count *= 2
    names = named.select("_row", F.struct("_blocks", F.get("_names", F.lit(0)).alias("of")).alias("_name"))
    return rows.drop("_blocks", "_names"), names


def mark_copies(
    docs: DataFrame,
    carried: list[str] | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
    hash_bits: int = 64,
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest ``key`` stays (``kept``),
    and ``keep_id`` is its key. A null key is smaller than any other; of rows
    that repeat the key too, exactly one stays. ``text_sha256`` is a digest of
    the lower-cased text for the reader and takes no part in the comparison.

    ``carried`` names the columns to return with the key (default: all);
    leaving out the text keeps it from being written and moved. Columns with
    the names of new ones are replaced. ``hash_bits`` shortens the hash of the
    names: more blocks then collide and need a rank, and results stay the same.
    """
    new = ["keep_id", "group_size", "kept", "text_sha256"]
    names = [c for c in (docs.columns if carried is None else [key, *carried]) if c not in new]
    lowered = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(
        *names, F.monotonically_increasing_id().alias("_row"), F.sha2(lowered, 256).alias("text_sha256"), lowered.alias("_text")
    )
    rows, named = _name_texts(rows, F.col("_text"), block_chars, hash_bits)
    keyed = named.join(rows.select("_row", F.col(key).alias("_key")), "_row")
    groups = keyed.groupBy("_name").agg(
        F.max(F.struct(F.col("_key").alias("id"), F.col("_row").alias("row"))).alias("_keep"),
        F.count(F.lit(1)).alias("group_size"),
    )
    kept = F.col("_row") == F.col("_keep.row")
    judged = named.join(groups, "_name").select("_row", F.col("_keep.id").alias("keep_id"), "group_size", kept.alias("kept"))
    return rows.join(judged, "_row").select(*names, *new)


def document_copies(spark, folder: str) -> DataFrame:
    """For each row of ``documents``, which row with the same text stays."""
    return mark_copies(read_table(spark, folder, "documents"), carried=[])

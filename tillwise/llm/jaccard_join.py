"""Documents whose sets of word shingles are alike, by a similarity join with prefixes.

Sets are ordered by hash. If two sets have a Jaccard similarity of at least t, the first
k = n - ceil(t * n) + 1 shingles of each share at least one, and k + m - 1 of each share at
least m. A longer prefix costs more look-ups but asks for more matches, so it can leave out
its most frequent shingles and still miss nothing. Each document takes the length that its
estimated number of candidates makes cheapest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tillwise.llm.links import components, keep
from tillwise.llm.words import mix, shingles, slices, word_hashes

#: Document keys are broadcast up to this many (8 bytes each), and joined by a shuffle beyond.
MOST_BROADCAST_ROWS = 1_000_000

_SET = StructType([StructField("key", LongType()), StructField("n", IntegerType()), StructField("tokens", ArrayType(LongType()))])


def prefix_length(n, percent: int):
    """k of the module text, for a column or an array of set sizes."""
    least = F.ceil(n * percent / 100) if isinstance(n, Column) else -(-n * percent // 100)
    return n - least + 1


def screened_length(n, percent: int):
    """Length of the prefix by which sets without any partner are sorted out."""
    return prefix_length(n, percent) * 3 // 2


def shingle_set(size: int, screened_percent: int | None = None):
    """A function from texts to their shingle sets: key, n, and the tokens in ascending order.

    The key is a hash of the whole set, so documents with equal sets have equal keys. With
    `screened_percent`, only the tokens that the screening for that similarity needs are
    returned. A text without words has a null set."""

    @F.arrow_udf(_SET)
    def sets(text: pa.Array) -> pa.Array:
        keys, counts, tokens = [], [], []
        for part in slices(text):
            hashes, bounds = shingles(*word_hashes(part), size)
            hashes >>= np.uint64(1)
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = np.unique(hashes[start:end])
                keys.append(int(mix(np.add.reduce(mix(own), keepdims=True) + np.uint64(len(own)))[0] >> np.uint64(1)))
                counts.append(len(own))
                tokens.append(own[: screened_length(len(own), screened_percent)] if screened_percent else own)
        n = np.array(counts, np.int32)
        ends = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *tokens]).astype(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(n), lists], ["key", "n", "tokens"], mask=pa.array(n == 0))

    return sets


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of pairs(a, b) whose sets are at least `percent` alike."""
    left = sets.select(F.col("key").alias("a"), F.col("tokens").alias("_left"))
    right = sets.select(F.col("key").alias("b"), F.col("tokens").alias("_right"))
    both = F.size(F.array_intersect("_left", "_right"))
    union = F.size("_left") + F.size("_right") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= union * percent).select("a", "b")


def with_partners(documents: DataFrame, screened: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct shingle sets that may have a partner: key, n, tokens.

    screened(key, n, tokens) has each document's prefix of half as much again as the shortest,
    k + k / 2. A partner shares more than half a shortest prefix of it, so a set stays only if
    that many of its tokens are in other sets too. A line that thousands of documents share
    does not keep them all, as its tokens are too few."""
    tokens = screened.select("key", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("token")
    # The smallest partner has ceil(n * percent / 100) tokens, and half its own prefix to share.
    least = F.floor(prefix_length(F.ceil(F.col("n") * percent / 100), percent) / 2) + 1
    keys = tokens.join(shared, "token").groupBy("key", "n").agg(F.count("*").alias("hits")).where(F.col("hits") >= least)
    one_each = screened.join(keys.select("key"), "key").groupBy("key").agg(F.min("doc_id").alias("_doc"))
    chosen = keep(one_each.select("_doc").distinct(), "partnered")
    if chosen.count() <= MOST_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    whole = documents.join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").select(shingle_set(size)("text").alias("s"))
    # The null key of an empty text is left out of the files only as they are read: a filter
    # before would build the sets of all documents.
    return keep(whole.select("s.*").dropDuplicates(["key"]), "sets").where("key IS NOT NULL")


def probes(index: DataFrame, percent: int) -> DataFrame:
    """The tokens by which each set looks for partners: key, n, root, repeated, needed,
    token.

    Considers prefixes that ask for m = 1, 2, 4, ... matches. Each leaves out its (m - 1) / 2
    most frequent tokens, so a partner still shares `needed` of the others. The cost of a
    prefix is the number of index rows it meets, over the matches it then asks for. A set with
    fewer than m indexed tokens in such a prefix has no partner, and asks for nothing."""
    found = index.groupBy("key", "n", "root", "repeated").agg(F.array_sort(F.collect_list(F.struct("df", "token", "at"))).alias("found"))
    k = prefix_length(F.col("n"), percent)
    # A partner may be smaller, and its indexed prefix must be long enough for m as well.
    most = F.greatest(prefix_length(F.ceil(F.col("n") * percent / 100), percent), F.lit(1))

    def choice(m: Column) -> Column:
        left_out = F.floor((m - 1) / 2).cast("int")
        taken = F.filter("found", lambda t: t.at < k + m - 1)
        rest = F.slice(taken, F.lit(1), F.when(F.size(taken) >= m, F.size(taken) - left_out).otherwise(0))
        needed = (m - left_out).cast("int")
        cost = F.aggregate(rest, F.lit(0.0), lambda total, t: total + t.df) / needed
        return F.struct(cost.alias("cost"), needed.alias("needed"), F.transform(rest, lambda t: t.token).alias("tokens"))

    options = F.filter(F.array(*[F.lit(2**i) for i in range(20)]), lambda m: m <= most)
    return found.select("key", "n", "root", "repeated", F.array_min(F.transform(options, choice)).alias("best")).select(
        "key", "n", "root", "repeated", "best.needed", F.explode("best.tokens").alias("token")
    )


def indexed(sets: DataFrame, percent: int) -> DataFrame:
    """The tokens of each set's prefix that are in other sets too: key, n, at, token, df, with
    `repeated`, how many such tokens the whole set has, and `typical`, their frequencies' sum over the
    size of the set.

    Sets share only repeated tokens, so one that has too few of them is left out. That settles
    most copies which were edited too much to be similar to anything."""
    tokens = sets.select("key", "n", F.posexplode("tokens").alias("at", "token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    found = keep(tokens.join(lists, "token"), "repeated-tokens")
    stats = found.groupBy(F.col("key").alias("_key"), "n").agg(F.count("*").alias("repeated"), (F.sum("df") / F.col("n")).alias("typical"))
    stats = stats.where(F.col("repeated") * 100 >= F.col("n") * percent).drop("n")
    prefix = found.where(F.col("at") < 2 * prefix_length(F.col("n"), percent))
    return keep(prefix.join(stats, F.col("key") == F.col("_key")).drop("_key"), "index")


def similar_links(sets: DataFrame, percent: int, tries: int = 3) -> DataFrame:
    """Links (a, b) between sets, enough to connect all that a chain of similar sets connects.

    First each set is compared with a few of the most typical sets in the lists of its tokens.
    The original of many copies is typical, so that joins most groups with few comparisons.
    The exact search then looks only for pairs that are still in different groups, in the
    lists where such groups meet."""
    index = indexed(sets, percent)
    leaders = index.groupBy("token").agg(F.max_by("key", F.struct("typical", "key")).alias("leader"))
    met = index.join(leaders, "token").where("key <> leader").groupBy("key", "leader").agg(F.count("*").alias("hits"))
    best = met.groupBy("key").agg(F.slice(F.sort_array(F.collect_list(F.struct("hits", "leader")), False), 1, tries).alias("best"))
    links = keep(verified(best.select(F.col("key").alias("a"), F.explode("best.leader").alias("b")), sets, percent), "near-links")

    groups = components(links).select(F.col("node").alias("_node"), "root")
    grouped = index.join(groups, F.col("key") == F.col("_node"), "left").withColumn("root", F.coalesce("root", "key"))
    grouped = keep(grouped.drop("_node", "typical"), "grouped")
    meeting = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
    meeting = keep(grouped.join(meeting, "token"), "meeting")
    listed = meeting.select("token", *[F.col(c).alias(f"{c}_b") for c in ("key", "n", "root", "repeated")])
    larger = F.struct("n", "key") > F.struct("n_b", "key_b")
    # The least overlap of similar sets of these sizes; neither can share more than it repeats.
    enough = F.least("repeated", "repeated_b") * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent
    pairs = (
        probes(meeting, percent)
        .join(listed, "token")
        .where((F.col("root") != F.col("root_b")) & larger & enough & (F.col("n_b") * 100 >= F.col("n") * percent))
        .groupBy(F.col("key").alias("a"), F.col("key_b").alias("b"))
        .agg(F.count("*").alias("hits"), F.first("needed").alias("needed"))
        .where("hits >= needed")
    )
    return links.unionByName(verified(pairs.select("a", "b"), sets, percent))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents(doc_id, text) that similar shingle sets connect: doc_id, n_shingles,
    component_id.

    Two documents are linked when their sets of `size`-word shingles share at least `percent`
    % of their union; a document with fewer words has them all as one shingle. component_id
    is the smallest doc_id that a chain of links reaches. Whole texts count, equal sets are
    always linked, and groups of equal sets are compared as one. A null, empty or blank text
    has no shingles and is linked with nothing, nor with another such text. Rows may repeat
    and are returned one by one. A null doc_id is returned as it is, and is a component's id
    only if no linked document has one. Other columns are ignored."""
    keyed = keep(documents.select("doc_id", shingle_set(size, percent)("text").alias("s")).select("doc_id", "s.*"), "screened")
    groups = components(similar_links(with_partners(documents, keyed, size, percent), percent))
    joined = keyed.join(groups.withColumnRenamed("node", "_node"), F.col("key") == F.col("_node"), "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), "key", F.coalesce("root", "key").alias("root")
    )
    joined = keep(joined, "grouped-documents")
    least = joined.where("root IS NOT NULL").groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    return joined.join(least.where("rows > 1"), F.col("root") == F.col("_root"), "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that `similar_documents` connects to a smaller doc_id.

    Of rows that share a doc_id, all stay or none. All columns stay."""
    groups = similar_documents(documents, size, percent)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")

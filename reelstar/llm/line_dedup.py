"""Remove lines that stand, word for word or nearly so, elsewhere in a corpus.

Lines are compared in a normal form: lower case, with everything but letters and
digits as one space. Each distinct line gets a SimHash of its longer words; the
short ones stand in most lines and would make all hashes alike. Lines whose
hashes differ in at most three bits agree on at least two of five blocks of
bits; many that differ in more bits do too. So only lines with two equal blocks
are compared, and among those with close hashes the edit distance in words decides. Of
each connected group of lines the first occurrence stays. Everything runs on
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.components import connected_components
from reelstar.llm.scratch import materialise

#: Hashes that differ in so many bits always meet; of those that meet, these are close.
DISTANCE = 3
CLOSE_BITS = 12
#: Edits allowed for each hundred words.
PERCENT_EDITS = 20
#: Words of fewer letters are left out of the hash; lines with fewer words in it are only compared exactly.
WORD_LETTERS = 4
LEAST_WORDS = 5
#: Word counts of three bits share a long: 21 bits each, enough for two million words a line.
_LANES, _LANE_BITS = 3, 21
#: Size of the filter that picks lines to compare; it does not grow with the corpus.
FILTER_BITS = 1 << 22


def _lines(docs: DataFrame) -> DataFrame:
    """Each line as it stands: doc_id, version (of the text), at (its place) and line."""
    return docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _normal(line: str) -> Column:
    """The form in which lines are compared."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _with_simhash(lines: DataFrame) -> DataFrame:
    """doc_id, version, at, line_key, words and simhash of each line that has letters or digits.

    A word adds its hash's bits to 63 counters, three to a long; a bit of the
    SimHash is set where more than half of the words have it. ``words`` counts
    the words that were hashed.
    """
    ones = sum(1 << (lane * _LANE_BITS) for lane in range(_LANES))
    lines = lines.withColumn("line", _normal("line")).withColumn("line_key", F.xxhash64("line"))
    words = lines.select("doc_id", "version", "at", "line_key", F.explode(F.split("line", " ")).alias("word")).withColumn(
        "h", F.when(F.length("word") >= WORD_LETTERS, F.xxhash64("word")))
    counters = [F.sum(F.shiftrightunsigned("h", bit).bitwiseAND(F.lit(ones))).alias(f"c{bit}") for bit in range(_LANE_BITS)]
    # Empty lines go last: a filter on the line itself would bring it into its normal form twice.
    counted = (words.groupBy("doc_id", "version", "at", "line_key")
               .agg(F.count("h").alias("words"), F.count_if(F.col("word") != "").alias("spelled"), *counters).where("spelled > 0"))
    mask = (1 << _LANE_BITS) - 1
    bits = [F.when(F.shiftrightunsigned(f"c{bit}", lane * _LANE_BITS).bitwiseAND(F.lit(mask)) * 2 > F.col("words"),
                   F.lit(1 << (bit + lane * _LANE_BITS))).otherwise(F.lit(0).cast("long"))
            for bit in range(_LANE_BITS) for lane in range(_LANES)]
    return counted.select("doc_id", "version", "at", "line_key", "words",
                          reduce(lambda a, b: a.bitwiseOR(b), bits).alias("simhash"))


def _block_keys(agree: int = 2) -> Column:
    """Keys of which two hashes within DISTANCE share at least one.

    Of ``DISTANCE + agree`` blocks of bits, ``agree`` are then equal. More blocks
    make longer keys: more rows, but fewer lines that meet by chance.
    """
    blocks = DISTANCE + agree
    edges = [round(i * _LANES * _LANE_BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return F.array(*(F.hash(F.lit(i), F.col("simhash").bitwiseAND(F.lit(sum(chosen))))
                     for i, chosen in enumerate(combinations(masks, agree))))


def _close(a: str, b: str) -> str:
    return f"bit_count({a} ^ {b}) <= {CLOSE_BITS}"


def _may_hold(keys: DataFrame) -> DataFrame:
    """One row with a bit for each of FILTER_BITS slots: whether a key falls there."""
    words = keys.groupBy(F.expr(f"pmod(key, {FILTER_BITS}) DIV 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(key, 64) AS int))")).alias("bits"))
    slots = keys.sparkSession.range(FILTER_BITS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    return slots.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("slots")) \
        .select(F.col("slots.bits").alias("slots"))


def _coded(line: str) -> str:
    """A line with one character for each word, so that an edit distance counts words."""
    return f"decode(unhex(array_join(transform(split({line}, ' '), w -> hex(19968 + pmod(hash(w), 20480))), '')), 'UTF-16BE')"


def _nearly_equal(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of line keys whose lines are within the allowed edit distance."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    keys = materialise(wanted.join(distinct, "line_key").select(
        "line_key", F.xxhash64("first.doc_id", "first.version", "first.at").alias("key")), "line-keys")
    # The filter of fixed size keeps most other lines out of the shuffle; the join decides.
    held = f"shiftright(slots[cast(pmod(key, {FILTER_BITS}) DIV 64 AS int)], cast(pmod(key, 64) AS int)) & 1 = 1"
    texts = (_lines(docs).select(F.xxhash64("doc_id", "version", "at").alias("key"), "line")
             .join(F.broadcast(materialise(_may_hold(keys), "line-filter")), F.expr(held)).drop("slots")
             .join(keys, "key").withColumn("line", _normal("line"))
             .selectExpr("line_key AS key", f"{_coded('line')} AS line").dropDuplicates(["key"]))
    texts = materialise(texts, "line-texts")
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
            .withColumn("allowed", F.expr(f"greatest(length(line_a), length(line_b)) * {percent} DIV 100").cast("int")))
    # A narrow band first: near copies of long lines are told in a fraction of the full work.
    return both.where("abs(length(line_a) - length(line_b)) <= allowed AND (levenshtein(line_a, line_b, least(16, allowed)) >= 0 "
                      "OR allowed > 16 AND levenshtein(line_a, line_b, allowed) >= 0)").select("a", "b")


def _meeting(posts: DataFrame) -> DataFrame:
    """The posts (line_key, simhash, block) that may have a close hash in their block.

    With each go the post before it and the first post of the block.

    Most lines that share a block do so by chance, and the more lines there are,
    the more of them meet. Where a post's whole block lies within two places of
    it, it stays only if one of those hashes is close; other posts always stay.
    """
    line = "(PARTITION BY block ORDER BY simhash, line_key)"
    places = {f"{way}_{step}": f"{way}(simhash, {step}) OVER {line}" for way in ("lag", "lead") for step in (1, 2, 3)}
    close = " OR ".join(_close("simhash", place) for place in places if not place.endswith("3"))
    return (posts.selectExpr("*", f"lag(line_key) OVER {line} AS key_before",
                             f"first_value(struct(line_key, simhash)) OVER {line} AS first", *(f"{value} AS {name}" for name, value in places.items()))
            .where(f"lag_3 IS NOT NULL OR lead_3 IS NOT NULL OR {close}")
            .selectExpr("line_key", "simhash", "block", "first", "if(key_before IS NULL, NULL, struct(key_before AS line_key, lag_1 AS simhash)) AS before"))


def _similar_lines(distinct: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Columns id and component for the keys of lines that have near copies."""
    posts = (distinct.where(F.col("words") >= LEAST_WORDS)
             .select("line_key", "simhash", F.explode(_block_keys()).alias("block")))
    posts = materialise(_meeting(posts), "blocks")
    # Neighbours and the first of each block: they connect most of a large group without spelling out its pairs.
    near = (posts.select("line_key", "simhash", F.explode(F.array("before", "first")).alias("other"))
            .where(f"other.line_key != line_key AND {_close('simhash', 'other.simhash')}")
            .select(F.col("other.line_key").alias("a"), F.col("line_key").alias("b")).distinct())
    near = materialise(near, "near-lines")
    links = materialise(_nearly_equal(near, distinct, docs, percent), "equal-lines")
    groups = connected_components(links)
    posts = (posts.join(groups, posts.line_key == F.col("id"), "left")
             .select("line_key", "simhash", "block", F.coalesce("component", "line_key").alias("component")))
    left, right = (posts.select("block", *(F.col(c).alias(f"{c}_{side}") for c in ("line_key", "simhash", "component")))
                   for side in "ab")
    across = (left.join(right, (left.block == right.block) & F.expr(
        f"(simhash_a < simhash_b OR simhash_a = simhash_b AND line_key_a < line_key_b) "
        f"AND component_a != component_b AND {_close('simhash_a', 'simhash_b')}"))
        .select(F.col("line_key_a").alias("a"), F.col("line_key_b").alias("b")).distinct()
        .join(near, ["a", "b"], "left_anti"))
    more = _nearly_equal(materialise(across, "across-lines"), distinct, docs, percent)
    return connected_components(groups.selectExpr("id AS a", "component AS b").unionByName(more))


def remove_repeated_lines(docs: DataFrame, percent_edits: int = PERCENT_EDITS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut out of the text, and the columns n_lines and n_removed.

    Lines end at ``\\n``. Of equal lines and of near copies the one in the
    document with the least id, and there the first, stays; lines without
    letters or digits always stay. A null text stays null with no lines. A text
    that loses all its lines becomes empty. Rows with the same id and text are
    one document and are treated alike. A text column of another name and any
    further columns are kept; only n_lines and n_removed are replaced.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    lines = materialise(_with_simhash(_lines(rows)), "lines")
    place = F.struct("doc_id", "at", "version")
    distinct = materialise(lines.groupBy("line_key").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min("words").alias("words"), F.min("simhash").alias("simhash")),
        "distinct-lines")
    groups = materialise(_similar_lines(distinct, rows, percent_edits), "line-groups")
    grouped = distinct.join(groups, distinct.line_key == groups.id)
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    kept = (grouped.join(kept, "component").select("line_key", "kept")
            .unionByName(distinct.where("first != last").join(groups, distinct.line_key == groups.id, "left_anti")
                         .select("line_key", F.col("first").alias("kept"))))
    removed = (lines.join(kept, "line_key").where(place != F.col("kept"))
               .groupBy("doc_id", "version").agg(F.collect_set("at").alias("at")))
    docs = docs.drop("n_lines", "n_removed")
    cut = "cut"
    while cut in map(str.lower, docs.columns):
        cut += "_"
    removed = materialise(removed, "removed-lines").select(F.struct("doc_id", "version", "at").alias(cut))
    split = F.split(text_col, "\n")
    joined = docs.join(removed, (F.col(id_col) == F.col(f"{cut}.doc_id")) & (F.xxhash64(text_col) == F.col(f"{cut}.version")), "left")
    left = F.filter(split, lambda line, at: ~F.array_contains(f"{cut}.at", at))
    return (joined.withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.size(split)).cast("long"))
            .withColumn("n_removed", F.when(F.col(cut).isNull(), 0).otherwise(F.size(f"{cut}.at")).cast("long"))
            .withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")))
            .drop(cut))


def with_own_lines(docs: DataFrame) -> DataFrame:
    """Documents without their repeated lines; one of which no visible text is left goes.

    Documents from which nothing was cut stay as they are. ``n_chars`` follows
    the new text.
    """
    left = remove_repeated_lines(docs).where("n_removed = 0 OR trim(text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return left


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that has lines of its own, with those lines only."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_own_lines(docs)

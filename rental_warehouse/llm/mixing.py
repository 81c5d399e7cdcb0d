"""Mixing sources to target weights.

The words of each source, document after document, are packed into blocks of one
length. A source gets as many slots in the mix as its target has blocks. Each slot
draws one of the output shards, so the counts of the sources in a shard are
multinomial while the totals keep the targets; the mixed texts are stored by shard. A
pseudorandom permutation of each source's block numbers maps slots to blocks; when all
are used it starts a second pass with another permutation. Joining on the block number
then tells what each document gives. Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.llm.common import small_side, written

#: A source's words are divided into equal blocks (give or take a word) of at most this length.
BLOCK_WORDS = 128
WEIGHTS = (5, 2, 1)
#: The mix has this share of all words, and at most this many times the words of any source.
SHARE, MOST_PASSES = 1.5, 2
SHARD_BLOCKS = 4096
#: Documents whose words are counted up in one group.
GROUP_ROWS = 5000
#: Slots that one row is expanded to at once.
SLOT_RUN = 10_000
ROUNDS = 24
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words that ASCII white space separates; none in a null text."""
    trimmed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), rf"^{SPACE}|{SPACE}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACE))).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: float = MOST_PASSES) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` of each source in words.

    In the order of their code points, null last, sources take the weights in
    turn. They divide ``share`` times all words by weight. A source stops at
    ``passes`` times its size, and the others divide the excess by weight.

    A common factor ``f`` solves this: target = min(passes * size, f * weight).
    Sources fill up in the order of size / weight. Were only those before a
    source full, the rest would share what is left at some factor; it rises while
    sources fill up and falls after that, so its maximum is ``f``. The table has
    one row for each source, not for each document.
    """
    by_name = F.col("source").isNull(), F.encode("source", "UTF-8")
    turn = (F.pmod(F.row_number().over(Window.orderBy(*by_name)) - 1, F.lit(len(weights))) + 1).cast("int")
    fill = Window.orderBy(F.col("most") / F.col("weight"), *by_name)
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("most", F.col("source_size") * float(passes))
            .withColumn("factor", left / F.sum("weight").over(after))
            .select("source", "source_size", F.least("most", F.max("factor").over(everything) * F.col("weight")).alias("target")))


def permuted(index: Column, count: Column, key: Column, rounds: int = ROUNDS) -> Column:
    """A pseudorandom permutation of 0 to ``count`` - 1, another one for each ``key``.

    The swap-or-not shuffle: each round pairs every index with the one at the same
    distance from a random centre, and a hash of the pair decides whether they swap.
    """
    def step(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), count) - at, count)
        return F.when(F.pmod(F.xxhash64(key, turn, F.greatest(at, other)), F.lit(2)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, step)


def blocks_of(plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """A plan of ``targets`` with how each source that the mix takes from is divided.

    It has ``blocks`` blocks of ``length`` words; the first ``longer`` ones have one word more.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    return plan.where("source_size > 0 AND target > 0").withColumn("blocks", blocks).withColumns(
        {"length": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks")})


def block_start(block: Column) -> Column:
    return block * F.col("length") + F.least(block, "longer")


def block_at(word: Column) -> Column:
    """The block that holds the word at a place of its source."""
    long_words = F.col("longer") * (F.col("length") + 1)
    return F.when(word < long_words, F.floor(word / (F.col("length") + 1))).otherwise(
        F.col("longer") + F.floor((word - long_words) / F.col("length")))


def mix_slots(divided: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of the sources of ``blocks_of``: ``shard``, ``source``, ``pass``, ``block``, and its words ``begin`` to before ``end``.

    Whole blocks, but for the last slot of a source, which takes what is left of the target.
    """
    run = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil("slots") - 1, F.lit(SLOT_RUN).cast("bigint"))).alias("first")
    each = F.explode(F.sequence("first", F.least(F.col("first") + SLOT_RUN, F.ceil("slots")) - 1)).alias("slot")
    slots = F.round(F.col("target") / F.col("source_size") * F.col("blocks"), 6)
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SHARD_BLOCKS))  # over one row for each source
    numbered = (divided.withColumn("slots", slots).withColumn("shards", shards).select("*", run)
                .repartition(int(divided.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "first").select("*", each)
                .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))))
    key = F.xxhash64(F.lit(seed), F.col("source"), F.col("pass"))
    drawn = numbered.withColumn("block", permuted(F.pmod("slot", "blocks"), F.col("blocks"), key))
    begin, end = block_start(F.col("block")), block_start(F.col("block") + 1)
    left = F.least(F.lit(1.0), F.col("slots") - F.col("slot"))
    return drawn.select(
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source", "slot"), F.col("shards")).alias("shard"), "source", "pass", "block",
        begin.alias("begin"), (begin + F.round(left * (end - begin)).cast("bigint")).alias("end"))


def positions(sized: DataFrame) -> DataFrame:
    """``sized`` (``row``, ``doc_id``, ``source``, ``size``) with ``start``, the words of the source before each row.

    Rows fall into groups of bounded size by a hash of the document; sums over
    the groups of a source, and within each group, give the starts. So a source
    that holds most rows is spread over many tasks, and the order does not depend
    on how the input is split.
    """
    rows = sized.count()
    grouped = sized.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(-(-rows // GROUP_ROWS) or 1)))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("source", "group").agg(F.sum("size").alias("sum"))
               .select("source", "group", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source", "group").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    mine = grouped.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = mine["source"].eqNullSafe(offsets["source"]) & (mine["group"] == offsets["group"])
    return mine.join(offsets, same).select(mine["row"], mine["source"], "size", (F.col("start") + F.col("offset")).alias("start"))


def taken_pieces(sized: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each row: ``row``, ``shard``, ``pass`` and the words ``first`` to before ``last``."""
    start, size = F.col("start"), F.col("size")
    divided = written(blocks_of(plan, block_words), "source-blocks")
    placed = positions(sized.where("size > 0")).join(
        small_side(divided.select(F.col("source").alias("_source"), "length", "longer")), F.col("source").eqNullSafe(F.col("_source")))
    packed = placed.select("row", "source", "start", "size", F.explode(F.sequence(block_at(start), block_at(start + size - 1))).alias("block"))
    slots = mix_slots(divided, seed)
    same = packed["source"].eqNullSafe(slots["source"]) & (packed["block"] == slots["block"])
    # There are as many slots as blocks, though the few rows they are expanded from look fit for a broadcast.
    return packed.join(slots.hint("merge"), same).select(
        "row", "shard", "pass", (F.greatest("begin", start) - start).alias("first"),
        (F.least("end", start + size) - start).alias("last")).where("first < last")


def mix_shares(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of each document, in words.

    One row for each row of ``docs``, with ``doc_id``, ``size``, ``source_size``,
    ``target`` (of its source), ``taken``, repeats counted: at most twice its
    size, and ``shards``, the output shards that its words go to. Null texts have no words; a null source is a source of its own;
    repeated rows count each. Columns other than ``doc_id``, ``text`` and
    ``source`` are ignored. Documents with ids of their own always give the same mix.
    """
    sized = written(docs.select("doc_id", "source", word_count().alias("size"), F.monotonically_increasing_id().alias("row")), "sizes")
    plan = written(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    taken = taken_pieces(sized, plan, block_words, seed).groupBy("row").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    return (sized.join(taken, "row", "left").join(small_side(plan), sized["source"].eqNullSafe(plan["source"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
                    F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards")))


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``, its rows gathered by output shard.

    Each unbroken run of words that a pass takes of a document is a row of its own, so
    no text goes on in another place than its author let it. It has the words and the
    white space after them; ``n_chars``, if there is such a column, is its length. A
    run belongs to the shard that its first block drew. Documents without words, and
    those whose blocks the target leaves out, are missing.
    """
    held = written(docs.select(F.struct("*").alias("doc"), word_count().alias("size"), F.monotonically_increasing_id().alias("row")), "mix-input")
    sized = held.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"), "size")
    plan = written(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    in_text = Window.partitionBy("row", "pass").orderBy("first")
    breaks = F.coalesce(F.lag("last").over(in_text) != F.col("first"), F.lit(True)).cast("int")
    runs = (taken_pieces(sized, plan, block_words, seed).withColumn("breaks", breaks).withColumn("run", F.sum("breaks").over(in_text))
            .groupBy("row", "pass", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min_by("shard", "first").alias("shard"))
            .groupBy("row").agg(F.collect_list(F.struct("shard", "first", "last")).alias("runs")))
    words = F.split(F.regexp_replace("doc.text", rf"^{SPACE}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def cut(words: Column, run: Column) -> Column:
        whole = (run["first"] == 0) & (run["last"] == F.col("size"))
        some = F.array_join(F.slice(words, (run["first"] + 1).cast("int"), (run["last"] - run["first"]).cast("int")), "")
        return F.struct(run["shard"].alias("shard"), F.when(whole, F.col("doc.text")).otherwise(some).alias("text"))

    # As the variable of an outer function, the words are split once for all runs of a text.
    texts = F.flatten(F.transform(F.array(words), lambda w: F.transform("runs", lambda r: cut(w, r))))
    mixed = held.join(runs, "row").select("doc", F.explode(texts).alias("mixed"))
    new = {"text": F.col("mixed.text"), "n_chars": F.length("mixed.text").cast("bigint")}
    # The whole text of a document ends here and is not shuffled with each of its runs.
    rows = mixed.select(F.struct(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]).alias("row"), "mixed.shard")
    return rows.repartition("shard").select("row.*")

"""Mix sources to target weights, with built-in functions only.

Each source's documents stand in a random order, repeated for as many epochs as its target needs and cut
off at the target's very word. That stream is divided into blocks of words, a hypergeometric splitting
tree deals the blocks to the output shards, and each shard is shuffled on its own.

The plan is made from ids and sizes alone. A source's order is built in many stretches at once, so no
task sees a whole source. Nor does any need the whole list of sources, which can be as long as that of
all web hosts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from roadtally.functions.columns import floor_div, coalesce_zero, sum_if
from roadtally.llm.hypergeometric import assign_blocks_to_shards
from roadtally.llm.text import document_key, first_words, uniform_hash, word_count
from roadtally.operators.joins import look_up
from roadtally.operators.ordered import with_preceding, with_range_block
from roadtally.storage import materialize, stores_result

# The words whose documents one task puts in order.
WORDS_PER_BUCKET = 1 << 28
MIN_BUCKETS = 1024


@dataclass(frozen=True)
class MixConfig:
    """What to mix. Sizes are in words.

    ``weights`` maps sources to weights, and a source that it lacks is left out. A sequence of weights
    is instead repeated over the sources in code point order, with the null source last. The sources
    share ``volume`` times the corpus's size. None gives more than ``max_epochs`` times its own size;
    what it can't give is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0:
            raise ValueError("a mix needs weights and a volume, none of them negative")
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """The mixture: a row of ``docs`` for each time that it is drawn, shard by shard in shuffled order.

    Adds the document's ``size`` and the fields of its draw (see :func:`plan_mix`). The one draw with
    which a source reaches its target may take less than the whole document; its ``text`` ends there.
    """
    draws = plan_mix(docs, mix).select("key", "size", inline("draws"))
    drawn = look_up(docs, document_key("source"), draws, "inner")
    text = when(
        col("taken") < col("size"), first_words("text", col("taken"))
    ).otherwise(col("text"))
    return (
        drawn.withColumn("text", text)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "shuffle_key")
    )


@stores_result
def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Per document: its ``key``, ``size``, ``source_size``, its source's ``target``, and its ``draws``.

    A draw has an ``epoch``, the words ``taken``, a ``shard`` and a ``shuffle_key`` that orders the shard.
    The plan depends on the rows and the seed alone, not on their order or partitions.

    Null is a source like any other. A null or empty text has size 0 and is never drawn. Rows with the
    same id, source and text are one document whose ``copies`` all count and are drawn together, which
    can leave a source short of its target by fewer words than that document has copies.
    """
    sized = docs.select(
        document_key("source").alias("key"), word_count("text").alias("size")
    )
    documents = materialize(
        sized.groupBy("key", "size").agg(count("*").alias("copies"))
    )
    sources = _source_targets(documents, mix)
    quotas = sources.withColumn(
        "blocks", floor_div(col("quota") + mix.block_words - 1, mix.block_words)
    )
    blocks = assign_blocks_to_shards(quotas, mix.shard_blocks, mix.seed)
    shards = materialize(
        blocks.select(struct("source_no", "block").alias("key"), "shard")
    )

    largest_source = sources.agg(coalesce_zero(F.max("source_size"))).first()[0]
    streams = _with_shuffled_offset(
        documents, max(MIN_BUCKETS, largest_source // WORDS_PER_BUCKET), mix.seed
    )
    passes = look_up(streams, struct("key.source"), sources).withColumn(
        "epoch", explode(sequence(lit(0), lit(mix.max_epochs - 1)))
    )
    position = col("epoch") * col("source_size") + coalesce_zero("offset")
    taken = least("size", floor_div(col("quota") - position, col("copies")))
    placed = materialize(
        passes.withColumns(
            {"block": floor_div(position, mix.block_words), "taken": taken}
        )
    )
    draw = struct(
        "epoch",
        "taken",
        "shard",
        xxhash64(lit(mix.seed), "epoch", "key").alias("shuffle_key"),
    )
    return (
        look_up(placed, struct("source_no", "block"), shards)
        .groupBy("key", "copies", "size", "source_size", "target")
        .agg(
            sort_array(
                collect_list(when(isnotnull("shard") & (col("taken") > 0), draw))
            ).alias("draws")
        )
    )


def _source_targets(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Per source, from a stored table: its number, size, ``target``, and that in whole words as its ``quota``."""
    sizes = documents.groupBy("key.source").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    order = ["nameless", "source"]
    ranged = with_range_block(sizes.withColumn("nameless", isnull("source")), *order)
    counted = with_preceding(
        ranged, "earlier", F.sum, lit(1), keys=[], order=order, block="block"
    )
    numbered = counted.select(
        struct("source").alias("key"),
        coalesce_zero("earlier").alias("source_no"),
        "source_size",
    )
    sources = materialize(numbered.withColumn("weight", _source_weight(mix.weights)))
    most = mix.max_epochs * col("source_size")
    target = least(
        most.cast("double"),
        col("weight") * _words_per_weight(sources, most, mix.volume),
    )
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    ).drop("weight")


def _words_per_weight(sources: DataFrame, most: Column, volume: float) -> float:
    """What a source gives per unit of its weight, unless that is more than the ``most`` that it has.

    Each pass reshares what the exhausted sources can't give. That is Newton's method on a concave
    function, so the level only rises, and a few passes do for any number of sources.
    """
    level = 0.0
    while True:
        exhausted = col("weight") * level >= most
        words_left = volume * F.sum("source_size") - sum_if(exhausted, most)
        reshared = sources.agg(
            try_divide(words_left, sum_if(~exhausted, col("weight")))
        ).first()[0]
        if reshared is None or reshared <= level:
            return level
        level = reshared


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]),
            (col("source_no") % len(weights)).cast("int"),
        )
    named = chain.from_iterable(
        (source, float(weight))
        for source, weight in weights.items()
        if source is not None
    )
    listed = try_element_at(
        create_map(*map(lit, named)).cast("map<string, double>"), "key.source"
    )
    return when(isnull("key.source"), float(weights.get(None, 0))).otherwise(
        coalesce_zero(listed)
    )


def _with_shuffled_offset(documents: DataFrame, stretches: int, seed: int) -> DataFrame:
    """Add each document's ``offset``: the words before it in a random order of its source, null if none."""
    return with_preceding(
        documents.withColumns(
            {"source": col("key.source"), "lot": uniform_hash(lit(seed), "key")}
        ),
        "offset",
        F.sum,
        col("size") * col("copies"),
        keys=["source"],
        order=["lot", "key"],
        block=floor(col("lot") * stretches),
    )

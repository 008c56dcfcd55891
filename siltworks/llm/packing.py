"""Packing tokenised documents into training sequences, with few cuts and little padding.

``cut_pieces`` tokenises, ``pack_pieces`` gives each piece its place, and ``assemble_sequences``
joins the ids. Pieces are dealt at random into shards of bounded size, each a bin-packing problem
with the corpus's own mix of lengths. Several islands (``genetic``) work on every shard as separate
groups, and between epochs a shuffle takes each island's best packing to the next one on a ring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from siltworks.llm import byte_bpe
from siltworks.llm.arrays import (
    Batches,
    sizes_to_offsets,
    pack_rows,
    ragged_indices,
    release_memory,
    slice_batches,
)
from siltworks.llm.corpus import select_keyed_texts
from siltworks.llm.genetic import Island
from siltworks.llm.workspace import Workspace

_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<int>, cost double, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """The effort spent on packing. ``children`` are bred per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 60
    seed: int = 0


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Each document's ids and then ``end_id``, cut only if they exceed ``capacity``.

    All pieces of a document but its first are full. Returns ``doc_id``, ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. A null or empty text is
    the one id ``end_id``, and a long one is tokenised in full. Ids are only carried along, so null
    ids and repeated rows give their pieces like any other row. An empty table gives no rows.
    """
    definition = byte_bpe.read_tokenizer_definition(tokenizer_path)
    texts = select_keyed_texts(documents, id_column, text_column).select(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        partial(
            _tokenize_and_split, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """The rows of ``pieces`` with a ``sequence_id`` and a gapless ``offset`` in that sequence.

    Only ``length`` is read, and it must lie between 1 and ``capacity``. Columns of the two new
    names are replaced. No shard gets more sequences than best-fit decreasing would give it. All
    chance is seeded by shard, island and epoch, so a repeated task repeats its result.
    """
    carried = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece",
        "monotonically_increasing_id() AS item",
        f"""IF(length BETWEEN 1 AND {capacity}, int(length),
            raise_error('a piece must hold 1 to {capacity} tokens')) AS length""",
    )
    with Workspace(pieces.sparkSession, "packing") as work:
        numbered = work.keep(carried)
    loose = numbered.filter(col("length") < capacity)
    shards = max(1, math.ceil(loose.count() / evolution.shard_pieces))
    items = sort_array(collect_list(struct("length", "item")), asc=False).alias("items")
    problems = loose.groupBy(pmod(xxhash64("item"), lit(shards)).alias("shard")).agg(
        items
    )

    best = _find_best_packings(
        problems.selectExpr("shard", "items.length AS lengths"), capacity, evolution
    )
    placed = problems.join(best, "shard").selectExpr(
        "shard", "inline(arrays_zip(items, packing))"
    )
    sequence = Window.partitionBy("shard", "packing").orderBy("items.item")
    places = placed.select(
        "items.item",
        first("items.item").over(sequence).alias("sequence_id"),
        (F.sum("items.length").over(sequence) - col("items.length")).alias("offset"),
    )
    return numbered.join(places, "item", "left").selectExpr(
        "piece.*",
        "coalesce(sequence_id, item) AS sequence_id",
        "coalesce(offset, 0L) AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``ids``, and its pieces' documents and lengths."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _tokenize_and_split(
    batches: Batches,
    definition: byte_bpe.TokenizerDefinition,
    capacity: int,
    end_id: int,
) -> Batches:
    encoder = None
    for batch in slice_batches(batches, "text"):
        encoder = encoder or byte_bpe.build_encoder(definition)
        encoded = encoder.encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        sizes = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        rows, piece = ragged_indices(-(-sizes // capacity))
        stops = (sizes[rows] - 1) % capacity + 1 + piece * capacity
        lengths = np.minimum(stops, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece.astype(np.int32),
                "start": stops - lengths,
                "length": lengths,
                "ids": pack_rows(ids.astype("<u4"), sizes_to_offsets(lengths)),
            }
        )
    del encoder
    release_memory()


def _find_best_packings(
    problems: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    def run_epoch(individuals: DataFrame, epoch: int) -> DataFrame:
        # Islands are small but slow, so they are spread by number instead of by size.
        width = individuals.sparkSession.sparkContext.defaultParallelism * 4
        islands = individuals.repartition(width, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda own: _run_epoch(own, epoch, capacity, evolution), _POPULATION_SCHEMA
        )

    individuals = problems.selectExpr(
        "*", f"explode(sequence(0, {evolution.islands - 1})) AS island"
    )
    for epoch in range(evolution.epochs):
        individuals = run_epoch(individuals, epoch)
    best = F.min(struct("cost", "packing"))["packing"].alias("packing")
    return individuals.groupBy("shard").agg(best)


def _run_epoch(
    individuals: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """An island's next population, and a copy of its best packing for the next island."""
    shard = individuals["shard"][0].as_py()
    home = individuals["island"][0].as_py()
    lengths = individuals["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([evolution.seed, shard, home, epoch])
    )
    if epoch:
        population = sorted(individuals["packing"].to_numpy(), key=np.ndarray.tobytes)
    else:
        population = island.founders(evolution.population)
    population = island.evolve(population, evolution.population, evolution.children)
    packings = [*population, population[0]]
    destinations = [home] * len(population) + [(home + 1) % evolution.islands]
    return pa.table(
        {
            "shard": [shard] * len(packings),
            "island": pa.array(destinations, pa.int32()),
            "lengths": [lengths] * len(packings),
            "cost": [island.cost(packing) for packing in packings],
            "packing": packings,
        }
    )

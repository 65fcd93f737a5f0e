"""Pack documents into fixed-capacity training sequences without unnecessary splits.

`tokenize_into_pieces` tokenizes, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the token ids. Planning needs only a histogram of lengths (see
`packing_plan`); each piece is then mapped to a slot by its rank among pieces of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.llm.arrays import counts_to_offsets
from churnworks.llm.packing_plan import Pattern, plan_sequences
from churnworks.llm.tokenizing import Tokenizer
from churnworks.llm.workers import map_texts
from churnworks.operators.frames import create_local_df
from churnworks.operators.running import with_running_totals
from churnworks.sources.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_PER_TASK = 1_000_000
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, repeats long, base long"


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns (id, piece, start, length, ids), where `ids` holds little-endian uint32 token ids and
    `start` is the piece's token offset in the document. Null and empty texts produce one piece
    containing only `end_id`. Texts are never truncated. Duplicate rows and rows with null ids each
    produce their own pieces. Empty input returns no rows, and other columns are dropped.
    """
    spark = docs_df.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = broadcast_tokenizer.value.encode(texts)
        token_counts = pc.list_value_length(encoded).to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), counts_to_offsets(token_counts)[1:], end_id
        )
        documents = np.split(
            ids.astype(_TOKEN_ID_DTYPE), counts_to_offsets(token_counts + 1)[1:]
        )[:-1]
        pieces = [
            [
                doc[start : start + capacity].tobytes()
                for start in range(0, len(doc), capacity)
            ]
            for doc in documents
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = F.posexplode_outer(
        map_texts(spark, text_col, tokenize_batch, "array<binary>")
    )
    return docs_df.select(id_col, pieces.alias("piece", "ids")).select(
        id_col,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    large_share: float = 0.25,
    groups: int = 256,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, overwriting those columns if present.

    Sequences are numbered from 0 and filled contiguously from offset 0. `key_cols` breaks ties
    between pieces of equal length, so reruns are deterministic. Duplicate rows and rows with null
    keys each get their own slot. Empty input returns no rows. Raises ValueError if a length is
    null, below 1 or above `capacity`. See `plan_sequences` for `large_share` and `groups`.
    """
    df = pieces_df.drop("sequence_id", "offset")
    df = materialize(
        df.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    )
    length = F.col("length")
    counts = dict(
        df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    patterns = plan_sequences(counts, capacity, large_share, groups)
    slots_df = create_local_df(
        pieces_df.sparkSession, _iter_slots(patterns), _SLOT_SCHEMA
    )

    keys = [F.col("row")[name] for name in key_cols]
    num_blocks = math.ceil(max(counts.values(), default=1) / _PIECES_PER_TASK)
    block = F.pmod(F.xxhash64(*keys), F.lit(max(num_blocks, 32)))
    ranked_df = with_running_totals(
        df, ["length"], block, keys, sums={"rank": F.lit(1)}
    )

    # Safe to broadcast: the slot count is bounded by the capacity, regardless of the piece count.
    rank = F.col("rank")
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length")
    assigned_df = assigned_df.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    return assigned_df.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div repeats").alias("sequence_id"),
        F.expr("base + (rank - first_rank) % repeats * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, pieces) rows.

    `pieces` holds (id, offset, length) structs sorted by offset.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", id_col, "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(
            sorted_pieces,
            lambda piece: F.struct(
                *(piece[n].alias(n) for n in (id_col, "offset", "length"))
            ),
        ).alias("pieces"),
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one slot per pattern entry, mapping a length's rank range to its sequences and offset."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        base_offset = 0
        for length, repeats in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += pattern.sequences * repeats
            yield length, first_rank, next_rank[
                length
            ], first_sequence, repeats, base_offset
            base_offset += length * repeats
        first_sequence += pattern.sequences

"""Cost-balanced packing of tokenised documents into training sequences."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ecospark.llm.common import PATTERN, table, tokenizer_path

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long, sequence_cost double")
END = np.array([0], "<u4").tobytes()


class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, as the tokenizer file
    at ``path`` gives them without added special tokens; the strings of special
    tokens in a text become their ids.

    The file's vocabulary is also a table of merge ranks, which a plainer encoder
    works through several times faster. Runs of white space too long for it are
    left to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # The vocabulary writes bytes that aren't printable as letters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.encoding = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


def attention_cost(length: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> float:
    """Cost of a piece of ``length`` tokens that attends only to itself."""
    return linear * length + quadratic * length * length


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Deal documents of ``lengths`` tokens to sequences: lists of (document, start, length).

    The sequences' capacities add up to exactly the tokens at hand: full ones,
    then one per power of two in the rest, so none needs padding. Documents
    over ``capacity`` first fill whole sequences. Pieces then go, longest
    first, to the cheapest sequence with room for them; one that fits nowhere
    is cut to fill the cheapest sequence with any room.
    """
    whole = [(d, s, capacity) for d, n in enumerate(lengths) for s in range(0, n - capacity + 1, capacity)]
    sequences = [[piece] for piece in whole]
    left = sum(lengths) - capacity * len(whole)
    rooms = [capacity] * (left // capacity)
    rooms += [1 << k for k in range(capacity.bit_length()) if left % capacity >> k & 1]
    first = len(sequences)
    sequences += [[] for _ in rooms]
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    for k, room in enumerate(rooms):
        by_room[room].append((0.0, first + k))
    cheapest = np.array([h[0][0] if h else np.inf for h in by_room])
    pieces = [(-(n % capacity), d, n - n % capacity) for d, n in enumerate(lengths) if n % capacity]
    heapq.heapify(pieces)
    while pieces:
        length, doc, start = heapq.heappop(pieces)
        length = -length
        room = length + int(np.argmin(cheapest[length:]))
        if cheapest[room] == np.inf:
            room = 1 + int(np.argmin(cheapest[1:]))
            heapq.heappush(pieces, (room - length, doc, start + room))
            length = room
        cost, k = heapq.heappop(by_room[room])
        cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
        sequences[k].append((doc, start, length))
        if room > length:
            heapq.heappush(by_room[room - length], (cost + attention_cost(length), k))
            cheapest[room - length] = by_room[room - length][0][0]
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024,
                   pool_tokens: int = 2_000_000, with_ids: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of ``capacity`` tokens.

    A document is its text's ids and a closing id 0, which is all that a null
    or empty text has. Each task packs its own rows in pools of about
    ``pool_tokens`` tokens, so memory is bounded and nothing is shuffled.
    Returns a row per piece; every id lies in exactly one piece, repeated rows
    are packed as often as they come, and no sequence needs padding: each holds
    ``capacity`` tokens or a smaller power of two. ``capacity`` must itself be
    a power of two. With ``with_ids``, each piece also carries its token ids.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    columns = PIECES + ", ids array<int>" * with_ids

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        held = 0

        def flush() -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for sequence in pack_lengths([len(ids) // 4 for _, ids in pool], capacity):
                offset, size = 0, sum(n for *_, n in sequence)
                cost = sum(attention_cost(n) for *_, n in sequence)
                for d, start, n in sequence:
                    doc_id, ids = pool[d]
                    piece = ids[4 * start:4 * (start + n)]
                    rows.append((doc_id, start, n, zlib.crc32(piece), len(ids) // 4, next_id, offset, size, cost)
                                + (np.frombuffer(piece, "<i4"),) * with_ids)
                    offset += n
                next_id += 1
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            return frame

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = encoder.encode(text or "")
                pool.append((None if pd.isna(doc_id) else int(doc_id), tokens + END))
                held += len(tokens) // 4 + 1
                if held >= pool_tokens:
                    yield flush()
                    pool, held = [], 0
        if pool:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))

"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer composes three parts: the normaliser, which writes a space as ``▁`` and puts one before the
text; one arc for each vocabulary piece; and byte fallback, whose arcs cost 1 a byte and so are taken
only for characters without a piece. In a vocabulary made by merging, a piece may follow another only if
merging their joined text gives exactly those two. Sequences whose neighbours all pass this test are
exactly what merging gives, so all other arcs have infinite weight and the shortest path is the encoding.

No piece has a ``▁`` after another character, or a comma or full stop after a letter, so paths meet there.
Every distinct word is therefore composed once and its path remembered.

A null or empty text has no pieces. Decoding gives the text back, except for a literal ``▁``, which becomes
a space. Repeated rows give repeated results.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import as_bytes, blocks, documents

MODEL_FILE = "piece_bpe_32k.model"
#: Words, and pairs of pieces, that a Python worker remembers.
MOST_WORDS = 1_200_000


class PieceTransducer:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  é") != "▁ﬁ▁▁é":
            raise ValueError(f"{path} changes characters before it encodes, which is not supported")
        self.ids, self.rank, self.fallback, self.text = {}, {}, {}, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.fallback[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, model.get_score(i)
                self.text.append(piece.replace("▁", " ").encode())
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in self.ids):
            raise ValueError(f"{path} has pieces that cross words, which is not supported")
        if any(re.search(r"[A-Za-z][,.]", piece) for piece in self.ids):
            raise ValueError(f"{path} has pieces that join a letter and a mark, which is not supported")
        self.beginnings = {piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.words: dict[bytes, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbouring symbols of a short text, highest score and then leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        pair = before, piece
        known = self.allowed.get(pair)
        if known is None:
            known = self.allowed[pair] = self.merge(before + piece) == [x for x in pair if x]
        return known

    def shortest_path(self, word: str) -> list[int]:
        """Piece ids of the cheapest path over a normalised word."""
        size = len(word)
        cost, last, begins = [0] + [np.inf] * size, [""] * (size + 1), [0] * (size + 1)
        for start in range(size):
            here, before = cost[start], last[start]
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                if piece not in self.beginnings:
                    break
                if here < cost[end] and piece in self.ids and self.may_follow(before, piece):
                    cost[end], last[end], begins[end] = here, piece, start
            if here < cost[start + 1]:
                fallback = here + len(word[start].encode("utf-8", "replace"))
                if fallback < cost[start + 1]:
                    cost[start + 1], last[start + 1], begins[start + 1] = fallback, "", start
        path, end = [], len(word)
        while end:
            raw = b"" if last[end] else word[end - 1].encode("utf-8", "replace")
            path.append([self.fallback[byte] for byte in raw] or [self.ids[last[end]]])
            end = begins[end]
        return [i for ids in reversed(path) for i in ids]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        if len(self.allowed) > MOST_WORDS:
            self.allowed.clear()
        docs = [re.findall(rb" +[^ \n]*|\n[^ \n]*", b" " + text if text else b"") for text in texts]
        new = set().union(*docs).difference(self.words)
        marked = {w for w in new if w[-1] in b",." and w[-2:-1].isalpha()}
        for word in (new - marked).union((w[:-1] for w in marked), (b",", b".")).difference(self.words):
            path = self.shortest_path(word.decode("utf-8", "replace").replace(" ", "▁"))
            self.words[word] = np.array(path, np.int32).tobytes()
        self.words.update({w: self.words[w[:-1]] + self.words[w[-1:]] for w in marked})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in docs]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:]


_transducers: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """One transducer for each file and Python worker."""
    if path not in _transducers:
        _transducers[path] = PieceTransducer(path)
    return _transducers[path]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every text, and whether they decode to the same text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for batch in batches:
            texts = as_bytes(batch["text"])
            for part in blocks(map(len, texts)):
                found = machine.encode(texts[part])
                same = [machine.decode(ids) == text for ids, text in zip(found, texts[part], strict=True)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                ids = batch["doc_id"][part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, lists, pa.array(same)], ["doc_id", "ids", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of every row of piece ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for batch in batches:
            texts = [machine.decode(np.array(ids or [], np.int64)).decode("utf-8", "replace") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

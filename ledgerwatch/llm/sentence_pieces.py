"""SentencePiece encoding and decoding as a scan that can be cut anywhere.

A byte-pair encoding is the one sequence of pieces in which every two neighbours would also stay apart if the text held only
those two. That turns merging into a path search: a path weighs 0 if all its neighbours may stand side by side and minus
infinity otherwise, and paths combine by adding weights and taking the maximum. So a giant document can be cut into parts.
Each part yields a matrix from the pieces that may cross its left edge to those that may cross its right edge; the matrices
combine associatively; then each part traces its own pieces back between the two edges that the whole text has chosen.

Pieces never continue from a letter into the next space, so a cut before a space has a single state. Only text without
spaces needs larger matrices.

Edge cases: NULL and empty texts have no pieces; characters outside the vocabulary become byte pieces; decoding gives the text
back, except that the mark U+2581, which stands for a space inside pieces, comes back as a space. Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import read_table, written

SPACE = "▁"
#: Longer texts are encoded in parts of this many characters.
PART_CHARS = 50_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CACHED_WORDS = 200_000
_SHORT = [2, 1]
#: Characters outside the vocabulary are numbered from here on along a path; all numbers stay below ``_CODES``.
_UNKNOWN, _CODES = 1 << 21, 1 << 22

Piece = tuple[int, int]
#: From the piece that crosses the left edge to the pieces that may cross the right edge.
Transfer = dict[Piece, list[Piece]]


class PieceCoder:
    """Encodes and decodes with the vocabulary of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(len(processor))]
        plain = [i for i in range(len(names)) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: processor.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b""] * len(names)
        for i in plain:
            self.raw[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([b])
        #: By their first three characters the lengths of pieces, longest first; any text may start with a piece of two characters or one.
        self.lengths: dict[str, list[int]] = {}
        for start, length in sorted({(name[:3], len(name)) for name in self.ids if len(name) > 2}, key=lambda found: -found[1]):
            self.lengths.setdefault(start, []).append(length)
        for found in self.lengths.values():
            found += _SHORT
        self.histories: dict[str, tuple[list[float], list[str], list[str]] | None] = {}
        self.apart = lru_cache(150_000)(self._apart)
        #: The answers of ``apart`` by the numbers of both pieces.
        self.neighbours: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _history(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How the characters of a piece join, best-scored neighbours first: the score of every step, and the first and last part before it.

        None if they do not end as one piece.
        """
        parts, scores, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -math.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            best = max(joined)
            if best == -math.inf:
                return None
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            scores.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
        return [*scores, -math.inf], firsts, lasts

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbours both become whole before anything joins across the edge between them."""
        for piece in (left, right):
            if piece not in self.histories:
                if len(self.histories) >= _CACHED_WORDS:
                    self.histories.clear()
                    return self._apart(left, right)
                self.histories[piece] = self._history(piece)
        a, b = self.histories[left], self.histories[right]
        if a is None or b is None:
            return False
        (left_scores, _, lasts), (right_scores, firsts, _) = a, b
        i = j = 0
        while True:
            across, x, y = self.scores.get(lasts[i] + firsts[j], -math.inf), left_scores[i], right_scores[j]
            if across > x and across >= y:  # of equal scores the leftmost pair joins first
                return False
            if x == y == -math.inf:
                return True
            if x >= y:
                i += 1
            else:
                j += 1

    def _ends(self, text: str, start: int, entry: Piece | None, until: int) -> dict[int, int]:
        """For every place that a valid path from the entry reaches: where its last piece starts."""
        begins = {start: entry[0] if entry else -1}
        known, apart, longest = self.ids, self.apart, self.longest
        for end in range(start + 1, until + 1):
            begin = end - longest if end - longest > start else start
            while begin < end:
                piece = text[begin:end]
                if (piece in known or end - begin == 1) and begin in begins:
                    before = begins[begin]
                    if before < 0 or apart(text[before:begin], piece):
                        begins[end] = begin
                        break
                begin += 1
        return begins

    def _path(self, text: str, start: int, entry: Piece | None, end: int) -> bytes:
        """The ids on the one valid path from the entry to ``end``.

        Long pieces are tried first. Only one valid path leads to each place, so a place that turned out to be a dead end is never tried again.
        """
        known, lengths, neighbours = self.ids, self.lengths, self.neighbours
        if len(neighbours) >= _CACHED_WORDS:
            neighbours.clear()
        # The piece before the path, if any, stands at the bottom of both lists.
        codes, starts = ([known.get(text[entry[0]:entry[1]], _UNKNOWN + ord(text[entry[0]]))], [entry[0]]) if entry else ([-1], [start])
        at, dead = start, set()
        while at < end:
            before = codes[-1]
            for length in lengths.get(text[at:at + 3], _SHORT):
                stop = at + length
                if stop > end or stop in dead:
                    continue
                code = known.get(text[at:stop])
                if code is None:
                    if length > 1:
                        continue
                    code = _UNKNOWN + ord(text[at])
                if before < 0:
                    break
                pair = before * _CODES + code
                apart = neighbours.get(pair)
                if apart is None:
                    apart = neighbours[pair] = self._apart(text[starts[-1]:at], text[at:stop])
                if apart:
                    break
            else:
                dead.add(at)
                codes.pop()
                at = starts.pop()
                continue
            codes.append(code)
            starts.append(at)
            at = stop
        del codes[0]
        if codes and max(codes) >= _UNKNOWN:
            codes = [i for code in codes for i in ([code] if code < _UNKNOWN else [self.byte_ids[b] for b in chr(code - _UNKNOWN).encode()])]
        return array("i", codes).tobytes()

    def encode_marked(self, text: str) -> np.ndarray:
        """Ids of a text with marked spaces that no piece enters or leaves."""
        found, words = self.words, _WORD.findall(text)
        out = list(map(found.get, words))
        if None in out:
            for i, word in enumerate(words):
                if out[i] is None:
                    out[i] = code = self._path(word, 0, None, len(word))
                    if len(found) >= _CACHED_WORDS:
                        found.clear()
                    if len(word) <= 64:
                        found[word] = code
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def crossing(self, text: str, edge: int) -> list[Piece]:
        """All pieces that may hold the last character before ``edge``; one that ends there if the next word starts there."""
        if edge in (0, len(text)) or (text[edge] == SPACE and text[edge - 1] != SPACE):
            return [(edge, edge)]
        return [(a, b) for a in range(max(0, edge - self.longest), edge) for b in range(edge, min(len(text), a + self.longest) + 1)
                if text[a:b] in self.ids or b - a == 1]

    def transfer(self, text: str, left: int, right: int) -> Transfer:
        """Which pieces at the right edge each piece at the left edge leads to."""
        exits = self.crossing(text, right)
        if len(exits) == 1 and exits[0] == (right, right):
            if self.crossing(text, left) == [(left, left)]:
                return {(left, left): exits}
        out = {}
        for entry in self.crossing(text, left):
            begins = self._ends(text, entry[1], entry if entry[0] < entry[1] else None, min(len(text), right + self.longest))
            out[entry] = [e for e in exits if (e[1] in begins if e[0] == e[1] else begins.get(e[1]) == e[0] or e == entry)]
        return out

    def between(self, text: str, entry: Piece, leave: Piece) -> np.ndarray:
        """Ids of the pieces after ``entry`` up to and with ``leave``."""
        if entry[0] == entry[1] and leave[0] == leave[1]:
            return self.encode_marked(text[entry[1]:leave[1]])
        return np.frombuffer(self._path(text, entry[1], entry if entry[0] < entry[1] else None, leave[1]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids from ``encode``; the space put before every text is dropped."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def marked(text: str | None) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def chosen_edges(transfers: list[Transfer], first: Piece) -> list[Piece]:
    """The piece at every edge on the one valid path through all parts, by combining the matrices from left to right."""
    reached: list[dict[Piece, Piece | None]] = [{first: None}]
    for matrix in transfers:
        reached.append({leave: entry for entry in reached[-1] for leave in matrix.get(entry, [])})
    edges = [next(iter(reached[-1]))]
    for states in reversed(reached[1:]):
        edges.append(states[edges[-1]])
    return edges[::-1]


def _part_edges(text: str, size: int) -> list[int]:
    """Cuts about every ``size`` characters, before a word where one starts in the last half of the part."""
    edges = [0]
    while len(text) - edges[-1] > size:
        cut = edges[-1] + size
        word = text.rfind(SPACE, cut - size // 2, cut)
        edges.append(word if word > 0 and text[word - 1] != SPACE else cut)
    return [*edges, len(text)]


def encode_documents(documents: DataFrame, model: bytes, part_chars: int = PART_CHARS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids: ``doc_id``, ``part``, ``ids`` and ``restored`` (decoding gives the part's text back).

    A text of up to ``part_chars`` characters is one part. Longer ones are cut, and their parts are encoded by different tasks.
    """
    # A Python worker keeps its copy of the broadcast between tasks, and with it the words it has already encoded.
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})

    def coder() -> PieceCoder:
        held = shared.value
        if "coder" not in held:
            held["coder"] = PieceCoder(held["model"])
        return held["coder"]

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, part int, ids array<int>, restored boolean"

    def encoded(ids: pa.Array, parts: list[int], codes: list[np.ndarray], restored: list[bool]) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype(np.int32)
        numbers = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *codes])))
        return pa.RecordBatch.from_arrays([ids, pa.array(parts, pa.int32()), numbers, pa.array(restored, pa.bool_())], names=["doc_id", "part", "ids", "restored"])

    def whole(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                block = batch.slice(start, 1000)
                texts = block.column(1).to_pylist()
                codes = [coder().encode_marked(marked(t)) for t in texts]
                yield encoded(block.column(0), [0] * len(codes), codes, [coder().decode(c) == (t or "") for c, t in zip(codes, texts, strict=True)])

    def cut(batches):
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                whole_text, reach = marked(value), 2 * coder().longest
                edges = _part_edges(whole_text, part_chars)
                for part, (left, right) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    start = max(0, left - reach)
                    yield pa.RecordBatch.from_pylist([{"row": key, "part": part, "start": start, "left": left, "right": right, "text": whole_text[start:right + reach]}], schema=_PART)

    def matrices(batches):
        for batch in batches:
            out = []
            for p in batch.to_pylist():
                found = coder().transfer(p["text"], p["left"] - p["start"], p["right"] - p["start"])
                move = lambda piece, by=p["start"]: [piece[0] + by, piece[1] + by]
                out.append({"row": p["row"], "part": p["part"], "moves": [move(a) + move(b) for a, leaves in found.items() for b in leaves]})
            yield pa.RecordBatch.from_pylist(out, schema=_MOVES)

    def choose(batches):
        for batch in batches:
            for row in batch.to_pylist():
                transfers: list[Transfer] = []
                for part in sorted(row["parts"], key=lambda p: p["part"]):
                    transfers.append({})
                    for a, b, c, d in part["moves"]:
                        transfers[-1].setdefault((a, b), []).append((c, d))
                edges = chosen_edges(transfers, (0, 0))
                yield pa.RecordBatch.from_pylist([{"row": row["row"], "part": i, "edge": [*edges[i], *edges[i + 1]]} for i in range(len(transfers))], schema=_EDGES)

    def traced(batches):
        for batch in batches:
            codes, restored = [], []
            for p, edge in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b, c, d = (x - p["start"] for x in edge)
                codes.append(coder().between(p["text"], (a, b), (c, d)))
                restored.append(b"".join(map(coder().raw.__getitem__, codes[-1].tolist())).decode(errors="replace") == p["text"][b:d].replace(SPACE, " "))
            yield encoded(batch.column(0), batch.column(1).to_pylist(), codes, restored)

    is_long = F.coalesce(F.length("text") >= part_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(whole, result)
    # Only giant texts get a row number; it is stored with their parts, so it cannot change between uses.
    giant = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    giant = written(giant, "giant-texts")
    parts = written(giant.select("row", "text").mapInArrow(cut, "row long, part int, start long, left long, right long, text string").repartition("row", "part"), "text-parts")
    moves = parts.mapInArrow(matrices, "row long, part int, moves array<array<long>>")
    edges = moves.groupBy("row").agg(F.collect_list(F.struct("part", "moves")).alias("parts")).mapInArrow(choose, "row long, part int, edge array<long>")
    placed = parts.join(edges, ["row", "part"]).join(giant.select("row", "doc_id"), "row").select("doc_id", "part", F.struct("text", "start").alias("piece"), "edge")
    return short.unionByName(placed.mapInArrow(traced, result))


_PART = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("start", pa.int64()), ("left", pa.int64()), ("right", pa.int64()), ("text", pa.string())])
_MOVES = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("moves", pa.list_(pa.list_(pa.int64())))])
_EDGES = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("edge", pa.list_(pa.int64()))])


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file, by default the byte-pair model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, in parts where it is very long."""
    codes = encode_documents(read_table(spark, data_dir, "documents"), read_model())
    return codes.select("doc_id", "part", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")

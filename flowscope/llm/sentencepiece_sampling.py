"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

A text can be cut into vocabulary pieces in many ways, which together form a lattice. Forward
filtering sums the weights of all ways to reach each position; walking back from the end, each
piece is then drawn with its exact probability. The draws come from a counter-based generator
seeded with the row's key, so a row gets the same segmentation on every run, machine and
partitioning. Joining the pieces gives the text back exactly.

The piece file is a public one and is only read. Its pieces carry merge ranks, so a piece's
probability follows its rank by Zipf's law. Characters without a piece are spelled in bytes.
No piece runs past the start of a word, so a text's lattice is a chain of word lattices. The
lattices of a batch's distinct words are filtered together in numpy, position by position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import mix, passes, schema_with

SPACE = "▁"
_BITS = np.int64(21)  # of a code point
_LITERAL = "\ud800"
_ZIPF_SHIFT = 2.7
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceLattice:
    """A vocabulary as a trie in sorted arrays, and the sampler over it."""

    def __init__(self, model: bytes, temperature: float = 1.0):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
        self.spelling = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i, piece in enumerate(self.byte_ids.tolist()):
            self.spelling[piece] = bytes([i])
        special = {*self.byte_ids.tolist()} | {i for i in range(len(self.pieces)) if processor.is_control(i) or processor.is_unknown(i)}
        nodes, ends = {(0, 0): 0}, {}
        for i, piece in enumerate(self.pieces):
            if i in special:
                continue
            node = 0
            for char in piece:
                node = nodes.setdefault((node, ord(char)), len(nodes))
            ends[node] = i
        keys = np.array([node << 21 | char for node, char in nodes], np.int64)
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.array(list(nodes.values()))[order]
        self.first_node = np.full(0x110000, -1)
        for (node, char), child in nodes.items():
            if node == 0 and child:
                self.first_node[char] = child
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[list(ends)] = list(ends.values())
        rank = np.array([-processor.get_score(i) for i in range(len(self.pieces))])
        self.weight = (np.clip(rank, 0, 1e6) + _ZIPF_SHIFT) ** (-1 / temperature)
        self.byte_weight = float(self.weight.min()) / 100
        self.longest = max(len(self.pieces[i]) for i in ends.values())

    def filter(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lattices of distinct words, longest first: (shares, pieces, first cell of each position, characters).

        A cell is a position of a word; the cells of all words' first characters come first, then all
        second ones, and so on. Row ``shares[cell]`` is the running chance that the piece which ends
        there has 1, 2, ... characters, given the characters up to there.
        """
        size = np.array([len(w) for w in words])
        flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        active = len(words) - np.searchsorted(size[::-1], np.arange(size[0] + 1), "right")  # words with a position
        cell = np.concatenate(([0], np.cumsum(active)))[:-1]
        word = np.repeat(np.arange(len(words)), size)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
        chars = np.empty(len(flat), np.int64)
        chars[cell[place] + word] = flat
        del flat, word, place
        shares = np.zeros((len(chars), self.longest), np.float32)
        pieces = np.empty((len(chars), self.longest), np.int32)
        at = np.repeat(np.arange(size[0]), active[:-1])
        node = self.first_node[chars]
        start = np.flatnonzero(node >= 0)
        node, at, depth = node[start], at[start], 1
        word = start - cell[at]
        while len(node):
            piece = self.piece_at[node]
            has = piece >= 0
            end = cell[at[has] + depth - 1] + word[has]
            shares[end, depth - 1], pieces[end, depth - 1] = self.weight[piece[has]], piece[has]
            more = word < active[at + depth]
            node, at, word = node[more], at[more], word[more]
            key = node << _BITS | chars[cell[at + depth] + word]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[found] == key
            node, at, word = self.nodes[found[ok]], at[ok], word[ok]
            depth += 1
        bare = np.flatnonzero(shares[:, 0] == 0)
        shares[bare, 0], pieces[bare, 0] = self.byte_weight, -1 - chars[bare]
        reach, origin = np.ones(len(chars)), np.ones(len(words))
        for end in range(size[0]):
            n, here = active[end], slice(cell[end], cell[end] + active[end])
            ways = shares[here].astype(float)
            for k in range(1, min(end, self.longest) + 1):
                ways[:, k - 1] *= reach[cell[end - k]:cell[end - k] + n]
            if end < self.longest:
                ways[:, end] *= origin[:n]
            total = ways.sum(axis=1)
            reach[here] = total
            np.cumsum(ways / total[:, None], axis=1, out=shares[here])
            if end % 4 == 3:  # only ratios count; this keeps long words from running out of range
                recent = [slice(cell[e], cell[e] + n) for e in range(max(0, end - self.longest), end + 1)]
                top = np.max([reach[x] for x in recent], axis=0)
                for x in recent:
                    reach[x] /= top
                origin[:n] /= top
        return shares, pieces, cell, size

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn with the text's seed."""
        words, counts, index = [], [], defaultdict(count().__next__)
        for text in texts:
            # A literal marker would be read back as a space; the stand-in can't occur in a text.
            marked = text.replace(SPACE, _LITERAL) if SPACE in text else text
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                found = [w[1:] for w in _WORDS.findall(SPACE + marked.replace(" ", SPACE))]
            else:
                found = marked.split(" ") if text else []
            words += map(index.__getitem__, found)
            counts.append(len(found))
        if not words:
            return [np.empty(0, np.int32)] * len(texts)
        distinct = [SPACE + w for w in index]
        by_length = np.argsort([-len(w) for w in distinct], kind="stable")
        rank = np.empty(len(distinct), np.int64)
        rank[by_length] = np.arange(len(distinct))
        shares, pieces, cell, size = self.filter([distinct[i] for i in by_length.tolist()])
        which, counts = rank[np.array(words)], np.array(counts)
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        key = mix(seeds[owner] ^ mix(place.astype(np.uint64) + np.uint64(1)))
        active = np.argsort(which, kind="stable")  # equal words together read the same memory
        word, drawn, step = which[active], [], 0
        end, key = size[word] - 1, key[active]
        while len(active):
            chance = ((mix(key + np.uint64(step)) >> np.uint64(40)).astype(np.float32) + 0.5) / 2.0**24
            here = cell[end] + word
            ways = shares[here]
            back = np.minimum((ways <= (chance * ways[:, -1])[:, None]).sum(axis=1), self.longest - 1)
            drawn.append((active, np.full(len(active), -step), pieces[here, back]))
            end = end - back - 1
            more = end >= 0
            active, word, end, key = active[more], word[more], end[more], key[more]
            step += 1
        word, back, ids = (np.concatenate(x) for x in zip(*drawn, strict=True))
        order = np.argsort(word * step + back + step - 1)
        ids, text_of = ids[order].astype(np.int64), owner[word[order]]
        ids, text_of = self._spell(ids, text_of)
        cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
        return [ids[a:b].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _spell(self, ids: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        bare = np.flatnonzero(ids < 0)
        if not len(bare):
            return ids, text_of
        codes, at = np.unique(-1 - ids[bare], return_inverse=True)
        spelled = [self.byte_ids[list((SPACE if chr(c) == _LITERAL else chr(c)).encode())] for c in codes.tolist()]
        count = np.ones(len(ids), np.int64)
        count[bare] = np.array([len(x) for x in spelled])[at]
        out = np.repeat(ids, count)
        first = np.cumsum(count) - count
        for k in range(4):
            longer = count[bare] > k
            out[first[bare[longer]] + k] = np.array([x[min(k, len(x) - 1)] for x in spelled])[at[longer]]
        return out, np.repeat(text_of, count)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))[1:].decode()


def encode(docs: DataFrame, model_path: str, key_col: str = "doc_id", text_col: str = "text",
           seed: int = 0, temperature: float = 1.0) -> DataFrame:
    """Add piece_ids (sampled segmentation), n_pieces and decoded (the text put together again).

    ``model_path`` names a SentencePiece file; ``temperature`` above 1
    spreads the draws, below 1 favours common pieces. Null and empty texts have no pieces and
    decode to an empty text. Rows with the same key and text get the same pieces. Columns of
    these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())  # one vocabulary file
    made = ("piece_ids", "n_pieces", "decoded")
    kept = docs.drop(*made)
    text_at = kept.columns.index(text_col)
    keyed = kept.withColumn("piece_ids", F.xxhash64(F.lit(seed), F.col(key_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(held.value, temperature)
        for batch in batches:
            seeds = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            texts = [t or "" for t in batch.column(text_at).cast(pa.large_string()).to_pylist()]
            for part in passes(map(len, texts), 1_000_000):
                ids = lattice.sample(texts[part], seeds[part])
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                new = [pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(sizes), pa.array(map(lattice.decode, ids), pa.string())]
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], *new], [*own.schema.names[:-1], *made])

    return keyed.mapInArrow(run, schema_with(kept, "piece_ids array<int>, n_pieces long, decoded string"))

"""Personal data in texts: exact patterns plus a character-level BiLSTM-CRF tagger.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers. The tagger
learns from labelled spans what such data looks like with its surroundings and adds spans that
the patterns miss, such as a number with odd separators. Its training spans are the patterns'
own finds in a bounded sample of passages, written in other ways that the patterns don't cover.

Every such span has a digit or an ``@``, so the tagger reads overlapping windows around these
characters in whole texts, however long, and on to the end of the words that stand there. Where windows overlap, each character's scores come
from the window in whose middle it lies most, and one pass over the joined scores decodes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.arrays import bounded_sample, map_batches, schema_with

KINDS = ("email", "ip", "card", "phone")

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_ANCHOR = re.compile("[0-9@]")

WINDOW, STEP, CONTEXT = 96, 48, 24
#: Longest way on to the end of a word; the name in an address has at most 64 characters.
WORD = 64
#: Characters of the passages that texts are cut into for training.
PASSAGE = 4000
#: A tagged span is added only if its characters' tags are at least this likely on average. One doubtful
#: character, such as a number's last digit, doesn't rule out the span.
CONFIDENCE = 0.95


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in found.split(".") if x.lstrip("0"))
    if kind == "card":
        return 16 <= len(_digits(found)) <= 19 and _luhn(_digits(found))
    if kind == "phone":
        return 8 <= len(_digits(found)) <= 15
    return True


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all valid pattern matches, by kind and then start."""
    if not _ANCHOR.search(text):
        return []
    need = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return [(kind, m.start(), m.end()) for kind in KINDS if need[kind] in text
            for m in _PATTERNS[kind].finditer(text) if _valid(kind, m.group())]


def _classes(text: str) -> np.ndarray:
    """Character classes: ASCII as it is with all digits alike, other letters 1, other characters 2."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.where(codes < 128, codes, np.where(codes < 0x2000, 1, 2)).astype(np.int64)
    out[(codes >= 48) & (codes <= 57)] = 48
    return out


@dataclass
class Tagger:
    """Bidirectional LSTM over character classes with CRF transitions between tags.

    Tags: 0 is outside; kind k begins with 1 + 2k and goes on with 2 + 2k.
    """

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(hidden: int = 20, seed: int = 7) -> Tagger:
        rng, tags = np.random.default_rng(seed), 1 + 2 * len(KINDS)
        w = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for side in ("f", "b"):
            w |= {f"{side}x": rng.normal(0, 0.3, (128, 4 * hidden)), f"{side}h": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))}
            w[f"{side}x"][:, hidden:2 * hidden] += 1.0  # remember at first
        return Tagger({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, side: str, chars: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, hidden) of one direction."""
        x, h_w = self.weights[f"{side}x"], self.weights[f"{side}h"]
        n, hidden = chars.shape[1], h_w.shape[0]
        h, c, states, kept = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32), np.empty((len(chars), n, hidden), np.float32), []
        for t in range(len(chars)):
            z = x[chars[t]] + h @ h_w
            gates = 1 / (1 + np.exp(-z[:, :3 * hidden]))
            g = np.tanh(z[:, 3 * hidden:])
            i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
            before, old = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            states[t] = h
            if keep:
                kept.append((i, f, o, g, before, tc, old))
        return states, kept

    def emissions(self, chars: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Tag scores (time, row, tag) for character classes (time, row)."""
        forward, fk = self._run("f", chars, keep)
        backward, bk = self._run("b", chars[::-1], keep)
        both = np.concatenate((forward, backward[::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (both, fk, bk)

    def posterior(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRF forward-backward: tag chances (time, row, tag), expected transitions and log total."""
        move = self.weights["move"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(len(scores) - 2, -1, -1):
            behind[t] = _logsum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        pairs = np.zeros_like(move)
        for t in range(1, len(scores)):
            pairs += np.exp(ahead[t - 1][:, :, None] + move + (scores[t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
        return np.exp(ahead + behind - total[None, :, None]), pairs, total

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Likeliest tags of one text's scores (time, tag)."""
        move, best, back = self.weights["move"], scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + move
            back.append(ways.argmax(0))
            best = ways.max(0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tagged windows (time, row), and its gradient."""
        scores, (both, fk, bk) = self.emissions(chars, keep=True)
        chance, pairs, total = self.posterior(scores)
        steps, n = chars.shape
        rows, times = np.arange(n), np.arange(steps)[:, None]
        gold = scores[times, rows, tags].sum() + self.weights["move"][tags[:-1], tags[1:]].sum()
        d = chance.copy()
        d[times, rows, tags] -= 1
        d /= n
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        hidden = both.shape[2] // 2
        grads = {"out": np.einsum("tnh,tnk->hk", both, d), "bias": d.sum((0, 1)), "move": pairs / n}
        d_both = d @ self.weights["out"].T
        for side, kept, seq, d_h in (("f", fk, chars, d_both[..., :hidden]), ("b", bk, chars[::-1], d_both[::-1, :, hidden:])):
            h_w = self.weights[f"{side}h"]
            every, g_h, back_h, back_c = np.empty((steps, n, 4 * hidden), np.float32), np.zeros_like(h_w), 0.0, 0.0
            for t in range(steps - 1, -1, -1):
                i, f, o, g, before, tc, old = kept[t]
                dh = d_h[t] + back_h
                dc = dh * o * (1 - tc * tc) + back_c
                dz = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)), axis=1)
                every[t] = dz
                g_h += old.T @ dz
                back_h, back_c = dz @ h_w.T, dc * f
            seen = (seq.reshape(-1, 1) == np.arange(128)).astype(np.float32)
            grads |= {f"{side}x": seen.T @ every.reshape(steps * n, -1), f"{side}h": g_h}
        return float(total.sum() - gold) / n, grads

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Train on tagged windows (row, time) with Adam."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            _, grads = self.gradients(chars[rows].T, tags[rows].T)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g / max(1.0, norm / 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= (rate * min(1.0, 3 * (1 - step / (steps + 1))) * change).astype(np.float32)
        return self


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _rewrite(kind: str, found: str, rng: np.random.Generator) -> str:
    """The same kind of datum in one of the ways people write it."""
    way = rng.integers(4)
    digits = _digits(found)
    if kind == "email" and way == 0:
        return found.replace("@", " @ ")
    if kind == "card" and way:
        return "-. "[way - 1].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "phone" and way:
        local = digits[-10:]
        return (f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"+{digits[:-10] or 1}.{local[:3]}.{local[3:6]}.{local[6:]}")[way - 1]
    return found


def training_windows(texts: list[str], seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Tagged windows (row, time) around the pattern finds, rewritten, and around other digits, left alone."""
    rng, chars, tags = np.random.default_rng(seed), [], []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: (s[1], -s[2]))
        for kind, start, end in spans:
            new = _rewrite(kind, text[start:end], rng)
            if len(new) > WINDOW - 4:
                continue
            lead = int(rng.integers(0, WINDOW - len(new)))
            before, after = text[max(0, start - lead):start], text[end:end + WINDOW]
            if _ANCHOR.search(before + after):  # a neighbour would need its own tags
                before, after = re.sub("[0-9@]", "e", before), re.sub("[0-9@]", "e", after)
            row = (before + new + after)[:WINDOW].ljust(WINDOW)
            tag, code = np.zeros(WINDOW, np.int64), 1 + 2 * KINDS.index(kind)
            tag[len(before)] = code
            tag[len(before) + 1:len(before) + len(new)] = code + 1
            chars.append(_classes(row))
            tags.append(tag)
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end in spans:
            taken[start:end] = True
        others = [m.start() for m in _ANCHOR.finditer(text) if not taken[m.start()]]
        for at in others[::8]:
            start = max(0, at - int(rng.integers(0, WINDOW)))
            if not taken[start:start + WINDOW].any():
                chars.append(_classes(text[start:start + WINDOW].ljust(WINDOW)))
                tags.append(np.zeros(WINDOW, np.int64))
    return np.array(chars).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def train(docs: DataFrame, text_col: str = "text", max_passages: int = 4000) -> Tagger | None:
    """A tagger fitted to texts with personal data; None if there are none.

    All texts are cut into passages of up to ``PASSAGE`` characters. Training uses at most
    ``max_passages`` different ones with a digit or ``@``, those first in hash order, so neither long
    texts nor copies are favoured or left out.
    """
    passages = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("text"))
    texts = [r.text for r in bounded_sample(passages.where("text rlike '[0-9@]'"), max_passages, distinct=True).collect()]
    chars, tags = training_windows(texts)
    return Tagger.new().fit(chars, tags) if len(chars) and tags.any() else None


def stretches_to_read(codes: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches of a text's character classes around digits and ``@``, out to the ends of words."""
    anchors = np.flatnonzero((codes == 48) | (codes == 64))
    if not len(anchors):
        return []
    gaps = np.concatenate(([-1], np.flatnonzero((codes == 32) | ((codes >= 9) & (codes <= 13))), [len(codes)]))
    low, high = np.maximum(anchors - CONTEXT, 0), np.minimum(anchors + 1 + CONTEXT, len(codes))
    start = np.maximum(gaps[np.searchsorted(gaps, low, "right") - 1] + 1, low - WORD)
    start, end = np.minimum(start, low), np.minimum(gaps[np.searchsorted(gaps, high)], high + WORD)
    heads = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
    return list(zip(start[heads].tolist(), end[np.append(heads[1:], len(end)) - 1].tolist(), strict=True))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each text, from overlapping windows around digits and ``@``."""
    stretches, rows, places = [], [], []
    for i, text in enumerate(texts):
        every = _classes(text) if _ANCHOR.search(text) else np.empty(0, np.int64)
        for start, end in stretches_to_read(every):
            codes = every[start:end]
            for at in range(0, max(1, len(codes) - WINDOW + STEP), STEP):
                rows.append(np.pad(codes[at:at + WINDOW], (0, WINDOW - len(codes[at:at + WINDOW])), constant_values=32))
                places.append((len(stretches), at))
            stretches.append((i, start, end))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    scores = [np.zeros((end - start, 1 + 2 * len(KINDS)), np.float32) for _, start, end in stretches]
    sure = [np.zeros((end - start, 1 + 2 * len(KINDS)), np.float32) for _, start, end in stretches]
    for first in range(0, len(rows), 1024):
        emitted = tagger.emissions(np.array(rows[first:first + 1024]).T)[0]
        chance = tagger.posterior(emitted)[0]
        for j, (which, at) in enumerate(places[first:first + 1024]):
            # A character belongs to the window in whose middle it lies most.
            low = at + (WINDOW - STEP) // 2 if at else 0
            n = min(at + WINDOW, len(scores[which]))
            scores[which][low:n], sure[which][low:n] = emitted[low - at:n - at, j], chance[low - at:n - at, j]
    for (i, start, _), score, chance in zip(stretches, scores, sure, strict=True):
        tags = tagger.decode(score)
        if not tags.any():
            continue
        at = 0
        while at < len(tags):
            if tags[at] % 2 == 1:
                end = at + 1
                while end < len(tags) and tags[end] == tags[at] + 1:
                    end += 1
                likely = chance[np.arange(at, end), tags[at:end]].mean()
                if likely >= CONFIDENCE:
                    out[i].append((KINDS[tags[at] // 2], start + at, start + end))
                at = end
            else:
                at += 1
    return out


def _plausible(kind: str, found: str) -> bool:
    """Whether a tagged span has what every datum of its kind has."""
    digits = len(_digits(found))
    if found != found.strip() or "\n" in found:
        return False
    return {"email": "@" in found and "." in found, "ip": bool(_PATTERNS["ip"].fullmatch(found)) and _valid("ip", found),
            "card": 16 <= digits <= 19 and _luhn(_digits(found)), "phone": 8 <= digits <= 15}[kind]


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text") -> DataFrame:
    """Add pattern_spans and spans: arrays of (kind, start, end) in code points, by kind and start.

    ``spans`` has the pattern matches and the tagger's finds that touch none of them. Null and
    empty texts have none. Columns of these names are replaced.
    """
    made = ("pattern_spans", "spans")
    kept = docs.drop(*made)
    held = docs.sparkSession.sparkContext.broadcast(tagger)
    text_at = kept.columns.index(text_col)
    spans = "array<struct<kind:string,start:bigint,`end`:bigint>>"
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [t or "" for t in batch.column(text_at).to_pylist()]
        base = [pattern_spans(t) for t in texts]
        added = tagged_spans(texts, held.value) if held.value else [[] for _ in texts]
        every = []
        for text, known, more in zip(texts, base, added, strict=True):
            new = [x for x in more if _plausible(x[0], text[x[1]:x[2]]) and not any(x[1] < end and start < x[2] for _, start, end in known)]
            every.append(sorted({*known, *new}, key=lambda s: (KINDS.index(s[0]), s[1])))
        new = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in x], span_type) for x in (base, every)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *made])
    return map_batches(kept, run, schema_with(kept, f"pattern_spans {spans}, spans {spans}"))


def mask(text: str | None, spans: list) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping ones become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(map(tuple, spans), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of ``spans`` in the text by its kind."""
    cover = F.udf(mask, "string")
    return found.withColumn(text_col, F.when(F.size("spans") > 0, cover(text_col, "spans")).otherwise(F.col(text_col)))

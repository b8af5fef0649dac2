"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find the standard forms.  A linear-chain conditional random field adds
forms that the patterns miss, such as a phone number without a country code.  It
labels words by their shape and the shapes beside them, is trained from a small
labelled table, and is decoded by Viterbi's algorithm for many word sequences at
once.  It reads every word that holds a digit or an at sign, with the words
around it; other words are never personal data here.

Spans are counted in code points, with an exclusive end.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm.batches import by_text_size

KINDS = ("email", "ip", "card", "phone")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Four numbers start where a number starts; without that, long numbers are read again from each digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TELLING = re.compile(r"[0-9@]+")
SPACE = " \t\n\r\x0b\x0c"
BETWEEN = SPACE + ",;"
PART = re.compile(r"[^\x20\x09-\x0D,;](?:[^,;]|[,;](?![\x20\x09-\x0D]))*")
DECODED_WORDS = 16_384  # held at once while labels are found
CONTEXT_WORDS = 3  # read on either side of a word with a digit or an at sign

# Training sentences, made up for this purpose: <kind:...> marks personal data.
LABELLED = """
Call me on <phone:555 0142> after six
Her number is <phone:(212) 555-0187> in the office
phone <phone:555-0199> or write to us
Tel. <phone:020 7946 0958> between 9 and 5
mobile: <phone:07700 900123>
ring <phone:0161-496-0000> and ask for Ann
Fax <phone:(030) 23125-100> , room 12
my cell <phone:415.555.0132> is always on
You can reach him at <phone:(416) 555-0111> today
write to <email:anna@localhost> about the keys
the address is <email:j.smith@intranet> now
mail <email:support@mailhost> for help
ask <email:office@server1> before noon
the machine at <ip:10.0.0.0/8> is down
server <ip:192.168.1.7:8080> refused the connection
ping <ip:172.16.0.9:443> from the console
card <card:4111-1111-1111> was refused
paid with card <card:5500 0000 0000> yesterday
In 1998 the town had 12500 people
Chapter 12 begins on page 341
It cost 1,299.00 in 2021 and 999.50 in 2023
Version 3.11.2 was released on 2023-02-08
The meeting is at 10:30 in room 204
Order 4512 was sent on 12/05/2022
She won 3-0 and 2-1 in the final
about 45% of 1200 people agreed
the years 1914-1918 changed it
Figure 7 shows 15 of the 320 samples
route 66 is 3940 km long
ISBN 978-3-16-148410-0 is out of print
He is 42 years old and 1.83 m tall
temperatures of 21.5 or -3.2 degrees
see section 4.2.1 and table 9
the token f3a9 77bc 01de is not a number
follow @news for more
meet @ the station at 8
population 1 204 000 in 2010
about 10000 words and 250 pages
key = a94a8fe5ccb19ba6 was revoked
password=77c2e91ab04f3d was in the file
the token=4f2c9a77d1b3 is set here
secret=0b91ffd2 and nothing else
password=903f22c1de7a is old
the 2nd and 3rd of May
hello world this is a plain sentence
the cat sat on the mat again
""".strip().split("\n")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans in standard form as ``(kind number, start, end)``, sorted."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        host = MAIL_HOST.match(text, at + 1)
        done = at + 1
        if host and start < at:
            spans.append((0, start, host.end()))
            done = host.end()
        at = text.find("@", done)
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _shape(word: str) -> str:
    """Letters as a or A, digits as 0, other characters as they are."""
    return "".join("0" if "0" <= c <= "9" else "a" if c.islower() else "A" if c.isalpha() else c for c in word)


def _features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["", *map(_shape, words), ""]
    short = [re.sub(r"(.)\1+", r"\1", s) for s in shapes]
    digits = [min(s.count("0"), 12) for s in shapes]
    return [("bias", "shape " + shapes[i], "short " + short[i], "before " + short[i - 1], "after " + short[i + 1],
             f"digits {digits[i]}", f"around {digits[i - 1]} {digits[i]} {digits[i + 1]}")
            for i in range(1, len(words) + 1)]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class ShapeField:
    """Linear-chain conditional random field; label 0 is none, label k is ``KINDS[k - 1]``."""

    def __init__(self, labelled: list[str] | None = None, steps: int = 300, rate: float = 0.1,
                 decay: float = 0.01) -> None:
        sequences, labels = zip(*map(self._parse, labelled or LABELLED))
        names = sorted({f for words in sequences for features in _features(words) for f in features})
        self.number = {name: i for i, name in enumerate(names)}
        size = len(KINDS) + 1
        # The last row of the weights stands for features never seen in training.
        self.weights, self.moves = np.zeros((len(names) + 1, size)), np.zeros((size, size))
        rows, lengths = self._encode(list(sequences))
        longest = rows.shape[1]
        truth = np.array([[*given, *[0] * (longest - len(given))] for given in labels])
        real = np.arange(longest) < lengths[:, None]
        one_hot = np.eye(size)[truth] * real[..., None]
        pairs = np.einsum("bti,btj->ij", one_hot[:, :-1], one_hot[:, 1:])
        squares = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            state, expected_pairs = self._marginals(self.weights[rows].sum(axis=2), real)
            gradient = np.zeros_like(self.weights)
            np.add.at(gradient, rows, (one_hot - state)[:, :, None, :])
            gradient[-1] = 0
            for weights, slope, square in zip((self.weights, self.moves), (gradient, pairs - expected_pairs), squares):
                slope = slope - decay * weights
                square += slope ** 2
                weights += rate * slope / np.sqrt(square + 1e-8)

    @staticmethod
    def _parse(line: str) -> tuple[list[str], list[int]]:
        words, labels = [], []
        for kind, marked, plain in re.findall(r"<(\w+):([^>]*)>|([^<]+)", line):
            found = (marked or plain).split()
            words += found
            labels += [KINDS.index(kind) + 1 if kind else 0] * len(found)
        return words, labels

    def _encode(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        rows = np.full((len(sequences), lengths.max(), 7), len(self.number))
        for i, words in enumerate(sequences):
            rows[i, :len(words)] = [[self.number.get(f, len(self.number)) for f in fs] for fs in _features(words)]
        return rows, lengths

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities per word and expected label pairs, by forward and backward sums."""
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, scores.shape[1]):
            step = _log_sum(ahead[-1][:, :, None] + self.moves, 1) + scores[:, t]
            ahead.append(np.where(real[:, t, None], step, ahead[-1]))
        for t in range(scores.shape[1] - 1, 0, -1):
            step = _log_sum(self.moves + (scores[:, t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(real[:, t, None], step, behind[-1]))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        state = np.stack([np.exp(a + b - total) for a, b in zip(ahead, behind)], axis=1) * real[..., None]
        pairs = np.zeros_like(self.moves)
        for t in range(1, scores.shape[1]):
            joint = ahead[t - 1][:, :, None] + self.moves + (scores[:, t] + behind[t])[:, None, :] - total[:, None]
            pairs += (np.exp(joint) * real[:, t, None, None]).sum(axis=0)
        return state, pairs

    def _scores(self, sequences: list[list[str]], start: int, stop: int) -> np.ndarray:
        """Label scores of the words from ``start`` to ``stop`` of each sequence, which may end earlier."""
        scores = np.zeros((len(sequences), stop - start, len(KINDS) + 1))
        first = max(start - 1, 0)  # features look at the words beside
        for row, words in enumerate(sequences):
            features = _features(words[first:stop + 1])[start - first:stop - first]
            if features:
                numbers = [[self.number.get(f, len(self.number)) for f in fs] for fs in features]
                scores[row, :len(features)] = self.weights[numbers].sum(axis=1)
        return scores

    def decode(self, sequences: list[list[str]]) -> list[list[int]]:
        """The most probable labels of each word sequence.

        Sequences of similar length are decoded side by side, as many as have
        ``DECODED_WORDS`` words together, and long ones in steps of so many words.
        """
        found: list[list[int]] = [[] for _ in sequences]
        waiting = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        while waiting:
            longest = len(sequences[waiting[-1]])
            part = waiting[-max(1, DECODED_WORDS // max(longest, 1)):]
            del waiting[-len(part):]
            lengths = np.array([len(sequences[i]) for i in part])
            step = max(1, DECODED_WORDS // len(part))
            best, back = None, np.zeros((max(longest - 1, 0), len(part), len(KINDS) + 1), np.int8)
            for start in range(0, longest, step):
                scores = self._scores([sequences[i] for i in part], start, min(start + step, longest))
                for t in range(start, start + scores.shape[1]):
                    if best is None:
                        best = scores[:, 0]
                        continue
                    choices = best[:, :, None] + self.moves
                    live = (t < lengths)[:, None]
                    back[t - 1] = np.where(live, choices.argmax(axis=1), np.arange(choices.shape[1]))
                    best = np.where(live, choices.max(axis=1) + scores[:, t - start], best)
            labels = np.zeros((max(longest, 1), len(part)), np.int8)
            if best is not None:
                labels[-1] = best.argmax(axis=1)
            for t in range(longest - 1, 0, -1):
                labels[t - 1] = back[t - 1][np.arange(len(part)), labels[t]]
            for i, row, length in zip(part, labels.T, lengths):
                found[i] = row[:length].tolist()
        return found


def telling_windows(text: str) -> list[list[tuple[int, int]]]:
    """Word spans around words with a digit or an at sign; overlapping windows are one."""
    if not TELLING.search(text):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    starts = np.array([w[0] for w in words])
    hits = np.array([m.start() for m in TELLING.finditer(text)])
    told = np.unique(np.searchsorted(starts, hits, side="right") - 1)
    cuts = np.flatnonzero(np.diff(told) > 2 * CONTEXT_WORDS) + 1
    return [words[max(part[0] - CONTEXT_WORDS, 0):part[-1] + CONTEXT_WORDS + 1] for part in np.split(told, cuts)]


def _joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What the spans cover, as ranges in order."""
    ranges: list[tuple[int, int]] = []
    for start, end in sorted(s[1:] for s in spans):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return ranges


def _parts(text: str, start: int, stop: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the field adds in a labelled range: the parts outside the ``taken`` ranges, cut after
    a comma or semicolon that ends a word."""
    first = bisect_right(taken, start, key=lambda r: r[1])
    inside = taken[first:bisect_left(taken, stop, lo=first, key=lambda r: r[0])]
    at = start
    for begin, end in [*inside, (stop, stop)]:
        a, b = at, max(begin, at)
        # The rest of a word that holds a taken span belongs to that span.
        while a > start and a < b and text[a] not in BETWEEN:
            a += 1
        while b < stop and a < b and text[b - 1] not in BETWEEN:
            b -= 1
        for m in PART.finditer(text, a, b):
            first, last = m.span()
            while first < last and text[last - 1] in ".,;:!?\"'>" + SPACE:
                last -= 1
            whole = m.span() == (start, stop)
            if first < last and (whole or TELLING.search(text, first, last)):
                yield first, last
        at = max(at, end)


def find_spans(texts: list[str], field: ShapeField) -> tuple[list, list]:
    """Per text, the spans of the patterns and those that the field adds to them.

    An added span never overlaps a pattern's span.
    """
    standard = [pattern_spans(t) for t in texts]
    taken = [_joined(spans) for spans in standard]
    windows = [(i, w) for i, t in enumerate(texts) for w in telling_windows(t)]
    labels = field.decode([[texts[i][a:b] for a, b in w] for i, w in windows])
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, words), given in zip(windows, labels):
        at = 0
        while at < len(words):
            end = at + 1
            while end < len(words) and given[end] == given[at]:
                end += 1
            if given[at]:
                added[i] += [(given[at] - 1, *part)
                             for part in _parts(texts[i], words[at][0], words[end - 1][1], taken[i])]
            at = end
    return standard, added


def find_personal_data(docs: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``doc_id, spans`` for every row and whole text of ``docs``.

    Repeated rows get equal results and an empty table an empty one.  ``spans`` is an array of ``kind, start, end, added`` in the order of ``KINDS``,
    then of ``start``; ``added`` marks what the field found beyond the patterns.  It
    is empty for a text without personal data, a null text included.  The field is
    trained where the job is started, on a few dozen sentences.
    """
    field = ShapeField(labelled)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "added": new}
                     for k, a, b, new in sorted([(*s, False) for s in standard] + [(*s, True) for s in added])]
                    for standard, added in zip(*find_spans(batch.column("text").to_pylist(), field))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))],
                                             ["doc_id", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, spans array<struct<kind:string,start:bigint,end:bigint,added:boolean>>")

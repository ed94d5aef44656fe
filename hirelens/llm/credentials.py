"""Secrets in texts: fixed patterns, and formats learned as probabilistic automata.

Values next to words such as "password" are labelled credentials; other long
tokens are ordinary.  From a sample of each, a tree of their prefixes is built
over classes of characters, and states whose continuations do not differ
significantly are merged.  The result gives every string a likelihood.  A token
is a secret by its format when credentials explain it much better than ordinary
tokens do, at a cutoff that hardly any ordinary token reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import map_values, or_empty

VALUE = "A-Za-z0-9+/_.=-"
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([%s]+)""" % VALUE
TOKEN = rf"(?<![{VALUE}])[{VALUE}]{{12,}}"
# The most values of each label that the automata learn from, and their longest.
SAMPLE = 1024
LONGEST = 80
# Fewer labelled credentials say nothing about formats.
FEWEST = 20
# Error level of the test that keeps two states apart.
DIFFERENCE = 0.05
LEAST_SCORE = 6.0
# Share of the ordinary sample that may pass the cutoff, as it can hold unmarked secrets.
FALSE_ALARMS = 0.005
FOUND = "found array<struct<start:int,end:int,kind:string,score:double>>"

_CLASSES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
            **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")}
_TO_CLASS = str.maketrans(_CLASSES)
_SYMBOLS = 4 + len("+/_.=-") + 1

_ASSIGNED = re.compile(ASSIGNED, re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(TOKEN)
KINDS = ("assign", "access", "hex", "format")


class FormatAutomaton:
    """A probabilistic automaton over character classes, learned by merging states.

    State 0 is the start.  ``visits`` and ``ends`` count the strings that reach a
    state and end there, ``moves`` gives a class its next state and count.
    """

    def __init__(self, values: list[str]):
        self.visits, self.ends, self.moves = [0], [0], [{}]
        for value in values:
            state = 0
            self.visits[0] += 1
            for sign in value.translate(_TO_CLASS):
                following, count = self.moves[state].get(sign, (len(self.visits), 0))
                if not count:
                    self.visits.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                self.moves[state][sign] = following, count + 1
                state = following
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Compare each state next to the kept ones with them; merge it into the first alike, or keep it."""
        kept, seen = [0], {0}
        while True:
            edge = max(((self.visits[following], -following, state, sign) for state in kept
                        for sign, (following, _) in self.moves[state].items() if following not in seen),
                       default=None)
            if edge is None:
                return
            _, minus, state, sign = edge
            for known in kept:
                if self._alike(known, -minus):
                    self.moves[state][sign] = known, self.moves[state][sign][1]
                    self._fold(known, -minus)
                    break
            else:
                kept.append(-minus)
                seen.add(-minus)

    def _alike(self, first: int, second: int) -> bool:
        pairs = [(first, second)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            bound = math.sqrt(0.5 * math.log(2 / DIFFERENCE)) * (n ** -0.5 + m ** -0.5)
            if bound >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for sign in self.moves[a].keys() | self.moves[b].keys():
                (to_a, x), (to_b, y) = self.moves[a].get(sign, (0, 0)), self.moves[b].get(sign, (0, 0))
                if abs(x / n - y / m) > bound:
                    return False
                if x and y and to_a != to_b:
                    pairs.append((to_a, to_b))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to a state and those that follow it."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for sign, (to_b, y) in self.moves[b].items():
                if sign in self.moves[a]:
                    to_a, x = self.moves[a][sign]
                    self.moves[a][sign] = to_a, x + y
                    pairs.append((to_a, to_b))
                else:
                    self.moves[a][sign] = to_b, y

    def log_likelihood(self, value: str) -> float:
        """Of the whole string; a move never seen counts half a time and leads to the start."""
        total, state = 0.0, 0
        for sign in value.translate(_TO_CLASS):
            following, count = self.moves[state].get(sign, (0, 0))
            total += math.log((count + 0.5) / (self.visits[state] + 0.5 * _SYMBOLS))
            state = following
        return total + math.log((self.ends[state] + 0.5) / (self.visits[state] + 0.5 * _SYMBOLS))


class FormatScorer:
    """How much better credentials explain a token than ordinary tokens do."""

    def __init__(self, secrets: list[str], ordinary: list[str]):
        self.secrets, self.ordinary = FormatAutomaton(secrets), FormatAutomaton(ordinary)
        reached = sorted(map(self.score, ordinary), reverse=True)
        self.cutoff = max([LEAST_SCORE, *reached[math.ceil(FALSE_ALARMS * len(reached)):][:1]])

    def score(self, value: str) -> float:
        return self.secrets.log_likelihood(value) - self.ordinary.log_likelihood(value)


def learn_formats(docs: DataFrame) -> FormatScorer | None:
    """Fit a scorer on at most ``SAMPLE`` distinct values of each label; None with too few credentials.

    The sample takes one value from each of ``SAMPLE`` ranges of hashes, the
    least by another hash.  Every value has the same chance, however many there
    are, and the sample stays the same however they are partitioned.
    """
    labelled = lambda pattern, group, secret: F.transform(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)),
        lambda value: F.struct(F.lit(secret).alias("secret"), value.alias("value")))
    values = docs.select(or_empty("text").alias("text")).select(F.inline(F.concat(
        labelled(ASSIGNED, 1, True), labelled(TOKEN, 0, False)))).where(
        F.length("value").between(12, LONGEST)).where(
        F.col("secret") | ~F.col("value").rlike(rf"[0-9a-f]{{16}}|AKIA[A-Z0-9]{{14}}|{ASSIGNED}"))
    rows = values.groupBy("secret", F.pmod(F.xxhash64("value"), F.lit(SAMPLE)).alias("part")).agg(
        F.min_by("value", F.xxhash64("value", F.lit(1))).alias("value")).collect()
    secrets = sorted(r.value for r in rows if r.secret)
    ordinary = sorted({r.value for r in rows if not r.secret}.difference(secrets))
    return FormatScorer(secrets, ordinary) if len(secrets) >= FEWEST else None


def marked_spans(text: str) -> list[tuple[int, int, str]]:
    """Assigned values of 12 characters or more, and access keys of 18 or more."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGNED.finditer(text) if m.end() - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and ``found``, the secrets in each whole text.

    ``found`` holds ``start`` and ``end`` in characters, end exclusive, ``kind``
    and ``score``, by start and then kind as listed in ``KINDS``.  Tokens that one
    pattern covers whole are not listed again for their format.  A null text has
    none; rows may repeat, and other columns are ignored.
    """
    scorer = learn_formats(docs)

    def make():
        def spans(text: str) -> list[dict]:
            found = [(s, KINDS.index(kind), e, 1.0) for s, e, kind in marked_spans(text)]
            tokens = [(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text)]
            for start, _, token in tokens:
                found += [(start + m.start(), 2, start + m.end(), 1.0) for m in _HEX.finditer(token)]
            if scorer:
                ends = Counter()
                for s, _, e, _ in found:
                    ends[s] = max(ends[s], e)
                known, reach = sorted(ends.items()), 0
                place = 0
                for start, end, token in tokens:
                    while place < len(known) and known[place][0] <= start:
                        reach = max(reach, known[place][1])
                        place += 1
                    if reach < end and (score := scorer.score(token)) > scorer.cutoff:
                        found.append((start, 3, end, score))
            return [{"start": s, "end": e, "kind": KINDS[k], "score": score} for s, k, e, score in sorted(found)]
        return lambda texts: [[spans(text) for text in texts]]

    names = [c for c in keep if c != "found"]
    filled = docs.select(*names, or_empty("text").alias("_text"))
    return map_values(filled, names, "_text", FOUND, make)


def redact(text: str, found: str = "found", mark: str = "[secret]"):
    """The column ``text`` with each stretch of ``found`` spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("kept"))
    step = lambda done, span: F.when(span.end <= done.end, done).otherwise(F.struct(
        span.end.alias("end"), F.concat(done.kept, F.when(span.start >= done.end, F.concat(
            F.col(text).substr(done.end + 1, span.start - done.end), F.lit(mark))).otherwise("")).alias("kept")))
    return F.aggregate(found, start, step, lambda done: F.concat(
        done.kept, F.col(text).substr(done.end + 1, F.length(text))))

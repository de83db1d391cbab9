"""Secrets in texts: plain rules, and a convolutional network for the rest.

Three rules find secrets by their form (``RULES``). Every other run of letters,
digits and signs that is long enough to be a secret is a candidate. A character
network in numpy reads it with the text around it: each filter looks at
``WIDTH`` neighbouring characters, its strongest answers inside the candidate
and around it are kept, and a weighted sum of these gives the probability.

``fit`` trains the network on all labelled findings, however many there are.
They are dealt into shares; in each round, every share trains a copy of the
network on all its findings, and the mean of the copies goes into the next
round. A finding is learnt with the text around it in one round and without it
in the next, so that the model also knows secrets by their own look. On all
findings set apart it then calibrates the probabilities and picks a threshold
for each form of candidate: the highest one that still finds ``RECALL`` of the
secrets. Forms of which no secret was labelled are never reported.

A null text is empty. Texts are read whole, one map over the rows; spans count
code points and don't include their end.
"""

import re
from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuekit.llm.labelled import logistic

#: Each rule's pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
LEARNT = "model"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}+=*")
FORMS = {
    "digits": re.compile(r"[\d_/+-]+=*"), "letters": re.compile(r"[A-Za-z_/+-]+=*"), "hex": re.compile(r"[\da-fA-F]+"),
    "mixed": re.compile(r".+"),
}
BEFORE, AFTER = 24, 8
WIDTH, FILTERS = 5, 24
#: Characters told apart: none, the printable ASCII ones and any other.
LETTERS = 97
#: Findings of a share, about, and of each label in it, at least: a rare label goes to several shares.
SHARE, SHARE_LABEL = 10_000, 1_000
#: Rounds, and the steps of each, at least.
ROUNDS, STEPS = 5, 80
BATCH, RATE, DECAY = 256, 0.01, 1e-4
RECALL = 0.95
#: Parts of 1 in which answers of the network are counted, and their largest size.
PARTS, LARGEST = 100, 50
#: Parts of 1 in which weights are summed: sums of whole numbers don't depend on their order.
WEIGHT_PARTS = 1 << 32
#: Characters of the windows that are read at once.
CELLS = 100_000
#: Characters whose answers fit into a processor's cache.
CACHED_CELLS = 2_000


class Finding(NamedTuple):
    """A span of a text, and the place of the secret in it."""

    kind: str
    start: int
    end: int
    first: int
    last: int


def rule_findings(text: str) -> list[Finding]:
    """The findings of the rules, by start and then in the order of the rules."""
    found = [
        Finding(kind, *match.span(), *match.span(group))
        for kind, (pattern, group, least) in RULES.items() for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least]
    return sorted(found, key=lambda f: f.start)


def candidates(text: str, known: list[Finding]) -> list[Finding]:
    """Runs that may be secrets and don't overlap the ``known`` findings."""
    return [
        Finding(LEARNT, *match.span(), *match.span()) for match in CANDIDATE.finditer(text)
        if not any(f.start < match.end() and match.start() < f.end for f in known)]


def form(secret: str) -> str:
    return next(name for name, pattern in FORMS.items() if pattern.fullmatch(secret))


class Window(NamedTuple):
    """A candidate with the text around it."""

    before: str
    secret: str
    after: str


def window(text: str, found: Finding) -> Window:
    return Window(text[max(0, found.first - BEFORE):found.first], text[found.first:found.last],
                  text[found.last:found.last + AFTER])


def letters_of(windows: list[Window]) -> np.ndarray:
    """A row of numbers for each window: characters of the secret are told from
    those around it, and 0 fills up."""
    size = max(len(w.before) + len(w.secret) + len(w.after) for w in windows) + WIDTH - 1
    rows = np.zeros((len(windows), size), np.int64)
    for row, (before, secret, after) in zip(rows, windows):
        text = before + secret + after
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) - 31
        codes[(codes < 1) | (codes >= LETTERS)] = LETTERS - 1
        codes[len(before):len(before) + len(secret)] += LETTERS
        row[WIDTH // 2:WIDTH // 2 + len(codes)] = codes
    return rows


class Network:
    """One layer of convolution, two maxima and a weighted sum."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.1, (WIDTH, 2 * LETTERS, FILTERS))
        self.bias = np.zeros(FILTERS)
        self.weights = draw.normal(0, 0.1, 2 * FILTERS)
        self.shift = np.zeros(1)

    def weights_in_order(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, self.shift]

    def _pooled(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter inside and around the secret, and its place."""
        rows = max(1, CACHED_CELLS // letters.shape[1])
        best, places = zip(*(self._pooled_rows(letters[at:at + rows]) for at in range(0, max(1, len(letters)), rows)))
        return np.concatenate(best), np.concatenate(places)

    def _pooled_rows(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = letters.shape[1] - WIDTH + 1
        answers = self.bias + sum(self.filters[k][letters[:, k:k + size]] for k in range(WIDTH))
        centre = letters[:, WIDTH // 2:WIDTH // 2 + size]
        places, best = [], []
        for part in (centre >= LETTERS, (centre > 0) & (centre < LETTERS)):
            held = np.where(part[:, :, None], answers, 0.0)
            place = held.argmax(axis=1)
            places.append(place)
            best.append(np.maximum(np.take_along_axis(held, place[:, None], 1)[:, 0], 0.0))
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def logits(self, windows: list[Window]) -> np.ndarray:
        """Read the windows in groups of about equal length."""
        result = np.zeros(len(windows))
        order = sorted(range(len(windows)), key=lambda i: len(windows[i].secret))
        while order:
            longest = len(windows[order[-1]].secret) + BEFORE + AFTER
            count = max(1, CELLS // longest)
            some, order = order[-count:], order[:-count]
            result[some] = self._pooled(letters_of([windows[i] for i in some]))[0] @ self.weights + self.shift
        return result

    def step(self, letters: np.ndarray, secret: np.ndarray, moments: list, turn: int) -> None:
        """One step of Adam on the logistic loss."""
        best, places = self._pooled(letters)
        error = (1 / (1 + np.exp(-np.clip(best @ self.weights + self.shift, -30, 30))) - secret) / len(secret)
        back = error[:, None] * self.weights * (best > 0)
        filters = np.zeros_like(self.filters)
        rows, which = np.arange(len(letters))[:, None], np.arange(2 * FILTERS) % FILTERS
        for k in range(WIDTH):
            np.add.at(filters[k], (letters[rows, places + k], which[None, :]), back)
        slopes = [filters, back.sum(0).reshape(2, FILTERS).sum(0), best.T @ error, error.sum(keepdims=True)]
        for values, slope, (mean, square) in zip(self.weights_in_order(), slopes, moments):
            slope = slope + DECAY * values
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            values -= RATE * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)

    def learn(self, windows: list[Window], label: np.ndarray, turn: int) -> None:
        """One round over all ``windows``; each batch has half of each label."""
        draw = np.random.default_rng(turn)
        groups = [np.flatnonzero(label == y) for y in (0, 1)]
        half = BATCH // 2
        steps = max(STEPS, -(-max(map(len, groups)) // half))
        drawn = np.stack([
            np.concatenate([draw.permutation(g) for _ in range(-(-steps * half // len(g)))])[:steps * half].reshape(steps, half)
            for g in groups], axis=1).reshape(steps, BATCH)
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in self.weights_in_order()]
        for step, at in enumerate(drawn, 1):
            some = [windows[i] if (i + turn) % 2 else Window("", windows[i].secret, "") for i in at]
            # long candidates are cut for training only
            self.step(letters_of([w._replace(secret=w.secret[:80]) for w in some]), label[at], moments, step)


def calibrated(logits: np.ndarray, calibration: tuple[float, float]) -> np.ndarray:
    intercept, slope = calibration
    return 1 / (1 + np.exp(-np.clip(intercept + slope * logits, -50, 50)))


class SecretModel(NamedTuple):
    """A network, the intercept and slope that calibrate it, and the least
    probability to report for each form of candidate."""

    network: Network
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, windows: list[Window]) -> np.ndarray:
        return calibrated(self.network.logits(windows), self.calibration)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(before, secret, after, label) of all findings: 1 for what the rules
    find, 0 for other candidates. Repeated findings count once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                known = rule_findings(text)
                rows += [(*window(text, f), int(f.kind != LEARNT)) for f in known + candidates(text, known)]
            yield pd.DataFrame(rows, columns=["before", "secret", "after", "label"])

    found = docs.select("text").mapInPandas(find, "before string, secret string, after string, label int")
    return found.groupBy("secret", "label").agg(F.min("before").alias("before"), F.min("after").alias("after")).select(
        "before", "secret", "after", "label")


def windows_of(rows: pd.DataFrame) -> list[Window]:
    return [Window(*row) for row in rows[["before", "secret", "after"]].itertuples(index=False)]


def train(findings: DataFrame, network: Network) -> Network | None:
    """``network`` trained on all ``findings``; None without both labels."""
    count = {row["label"]: row["count"] for row in findings.groupBy("label").count().collect()}
    if not (count.get(0) and count.get(1)):
        return None
    shares = -(-(count[0] + count[1]) // SHARE)
    copies = [min(shares, -(-SHARE_LABEL * shares // count[y])) for y in (0, 1)]
    dealt = findings.withColumn("share", F.explode(F.expr(
        f"transform(sequence(1, if(label = 1, {copies[1]}, {copies[0]})), i -> pmod(shiftright(draw, 2) + i, {shares}))"
    ))).repartition(shares, "share").checkpoint()
    for turn in range(ROUNDS):

        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["secret", "label", "before", "after"], ignore_index=True)
            copy = deepcopy(network)
            copy.learn(windows_of(rows), rows["label"].to_numpy(float), turn)
            weights = np.concatenate([v.ravel() for v in copy.weights_in_order()])
            return pd.DataFrame({"place": np.arange(len(weights)), "weight": np.rint(weights * WEIGHT_PARTS).astype(np.int64)})

        total = dealt.groupBy("share").applyInPandas(learn, "place int, weight long").groupBy("place").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("copies")).toPandas().sort_values("place")
        mean = (total["weight"] / total["copies"]).to_numpy() / WEIGHT_PARTS
        network = Network()
        for values in network.weights_in_order():
            values[...], mean = mean[:values.size].reshape(values.shape), mean[values.size:]
    return network


def fit(findings: DataFrame, seed: int = 0) -> SecretModel:
    """Train on a table of labelled findings (before, secret, after, label) of
    any size. Without both labels the model reports nothing."""
    findings = findings.select(
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("before", "secret", "after")), F.col("label").cast("int").alias("label"),
        F.xxhash64("secret", "label").alias("draw")).checkpoint()
    network = train(findings.where("pmod(draw, 4) != 0"), Network(seed))
    if network is None:
        return SecretModel(Network(seed), (0.0, 1.0), {})

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """With the text around each finding, and for secrets also without it, by form."""
        for batch in batches:
            windows, label = windows_of(batch), batch["label"].to_numpy()
            alone = [Window("", w.secret, "") for w, y in zip(windows, label) if y]
            logits = np.concatenate([network.logits(windows), network.logits(alone)])
            yield pd.DataFrame({
                "form": [""] * len(windows) + [form(w.secret) for w in alone], "label": [*label, *[1] * len(alone)],
                "part": np.floor(np.clip(logits, -LARGEST, LARGEST) * PARTS).astype(np.int32)})

    # all answers, as a few thousand counts
    counts = findings.where("pmod(draw, 4) = 0").mapInPandas(answers, "form string, label int, part int").groupBy(
        "form", "label", "part").count().toPandas().sort_values(["form", "label", "part"])
    around = counts[counts["form"] == ""]
    calibration = logistic(((around["part"] + 0.5) / PARTS).to_numpy(), around["label"].to_numpy(float), around["count"].to_numpy())
    thresholds = {}
    for name, known in counts[counts["form"] != ""].groupby("form"):
        lowest = np.minimum(*(calibrated((known["part"].to_numpy() + k) / PARTS, calibration) for k in (0, 1)))
        order = np.argsort(lowest, kind="stable")
        reached = np.cumsum(known["count"].to_numpy()[order])
        missed = int((1 - RECALL) * (reached[-1] - 1))
        thresholds[name] = max(0.5, float(lowest[order][np.searchsorted(reached, missed, "right")]))
    return SecretModel(network, calibration, thresholds)


def scan(text: Column, model: SecretModel) -> Column:
    """The secrets of each text by start: kind (a rule or ``LEARNT``), start,
    end and the network's probability. Findings of the rules always stay."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,probability:double>>")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            findings, windows = [], []
            for text in batch.fillna(""):
                known = rule_findings(text)
                findings.append(known + candidates(text, known))
                windows += [window(text, f) for f in findings[-1]]
            probability = iter(model.probabilities(windows).tolist())
            forms = iter(windows)
            kept = []
            for row in findings:
                scored = [(f, next(probability), form(next(forms).secret)) for f in row]
                kept.append(sorted(
                    ({"kind": f.kind, "start": f.start, "end": f.end, "probability": p} for f, p, name in scored
                     if f.kind != LEARNT or p >= model.thresholds.get(name, 2.0)), key=lambda f: f["start"]))
            yield pd.Series(kept, dtype=object)

    return found(text)

"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1, and one binary classifier for each
of its places predicts that bit from the text's letter n-grams. The predicted
bits need not form a codeword: each language is charged the losses its own
codeword would have on the classifiers' outputs, weighted by how well each
classifier did in training, and the lowest charge wins. A text is flagged as
ambiguous when the second-best language comes close.
"""

from dataclasses import dataclass
from itertools import product
from typing import Iterator, List, Optional, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import features

PROFILE_BITS = 11
DOCUMENTS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
STEPS = 150
AMBIGUOUS_BELOW = 0.6
# Letters keep their bytes in lower case, everything else in ASCII becomes a space.
LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def letter_profile(text: str) -> np.ndarray:
    """Frequencies of the text's hashed byte n-grams (one to four bytes of words and their edges)."""
    size = 1 << PROFILE_BITS
    counts = np.zeros(size)
    for part in features.chunks(b" " + text.lower().encode("utf-8", "surrogatepass") + b" "):
        data = LETTER[np.frombuffer(part, np.uint8)].astype(np.uint32)
        gram = data[:-1] * np.uint32(0x01000193) ^ data[1:]
        for later in (data[2:], data[3:]):
            gram = gram[:len(later)] * np.uint32(0x01000193) ^ later
            at = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - PROFILE_BITS)
            counts += np.bincount(at, minlength=size)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language, far from every other row."""
    if languages <= 6:
        # All ways to part the languages in two.
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(columns, dtype=np.float64).reshape(-1, languages).T
    bits = int(np.ceil(10 * np.log2(languages)))
    trials = [np.random.default_rng(seed).choice([-1.0, 1.0], (languages, bits)) for seed in range(50)]
    return max(trials, key=lambda m: -np.max(m @ m.T - 2 * bits * np.eye(languages)))


@dataclass
class LanguageModel:
    languages: List[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, profile: np.ndarray) -> Tuple[str, float]:
        """The likeliest language, and its share of the belief (0 to 1)."""
        outputs = np.append(profile, 1.0) @ self.weights
        charge = np.logaddexp(0.0, -self.codes * outputs) @ self.trust
        belief = np.exp(charge.min() - charge)
        best = int(np.argmin(charge))
        return self.languages[best], float(belief[best] / belief.sum())


def fit(profiles: np.ndarray, labels: List[str]) -> LanguageModel:
    """One logistic classifier per bit of the codewords, with all languages weighing the same."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    at = np.searchsorted(languages, labels)
    inputs = np.hstack([profiles, np.ones((len(profiles), 1))]).astype(np.float32)
    wanted = codes[at].astype(np.float32)
    share = (1.0 / np.bincount(at)[at] / len(languages)).astype(np.float32)[:, None]
    weights = np.zeros((inputs.shape[1], codes.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(STEPS):
        ahead = weights + np.float32(0.9) * speed
        pull = inputs.T @ (share * wanted / (1.0 + np.exp(np.clip(wanted * (inputs @ ahead), -30, 30))))
        speed = np.float32(0.9) * speed + np.float32(4.0) * (pull - np.float32(1e-5) * ahead)
        weights = weights + speed
    right = (share * (wanted * (inputs @ weights) > 0)).sum(axis=0)
    return LanguageModel(languages, codes, weights.astype(np.float64), np.clip(2 * right - 1, 0.05, 1.0).astype(np.float64))


def train_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> Optional[LanguageModel]:
    """A model of the languages in ``docs`` (doc_id, text, lang); None if no row has both text and language.

    Learns from at most ``per_language`` documents of each language, those
    with the smallest hashes of their id; profiles are computed where the
    documents are, and only these are gathered in one task.

    Documents are counted first. Only those whose hash lies in the lowest part
    of its range, twice as wide as needed, are ranked, so a language's ranking
    stays small however many documents it has.
    """
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("place")
    )
    part = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.count(F.lit(1)))
    bounds = usable.groupBy("lang").agg((part * 2.0**64 - 2.0**63).alias("bound"))
    chosen = (
        usable.join(F.broadcast(bounds), "lang")  # a row per language, fewer than the sample itself
        .filter(F.col("place") <= F.col("bound"))
        .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= per_language).select("doc_id", "lang").distinct()
    )

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(t or "").astype(np.float32).tobytes() for t in texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(lang, data) for b in batches for lang, data in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        if rows:
            model = fit(np.array([np.frombuffer(data, np.float32) for _, data in rows]), [lang for lang, _ in rows])
            out = [model.languages], [model.weights.tobytes()], [model.trust.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["languages", "weights", "trust"])

    profiles = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "lang", profile("text").alias("profile"))
    learned = (
        profiles.repartition(1).sortWithinPartitions("lang", "doc_id", "profile").select("lang", "profile")
        .mapInArrow(run, "languages array<string>, weights binary, trust binary").first()
    )
    if learned is None:
        return None
    codes = codewords(len(learned.languages))
    weights = np.frombuffer(learned.weights).reshape(-1, codes.shape[1])
    return LanguageModel(list(learned.languages), codes, weights, np.frombuffer(learned.trust))


def language(text: Column, model: Optional[LanguageModel]) -> Column:
    """Column of struct (lang, score, ambiguous).

    ``lang`` is ``und``, with score 0, for null, for texts without a letter,
    and for all texts if there is no model.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series, lettered: pd.Series) -> pd.DataFrame:
        rows = []
        for text, usable in zip(texts, lettered):
            lang, score = model.predict(letter_profile(text)) if usable and model else (UNDETERMINED, 0.0)
            rows.append((lang, score, score < AMBIGUOUS_BELOW))
        return pd.DataFrame(rows, columns=["lang", "score", "ambiguous"])

    return identify(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))

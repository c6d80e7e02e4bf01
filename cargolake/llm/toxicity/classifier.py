"""Score text toxicity from the clauses matched by the grammar."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, exp, lit, log, log1p

from cargolake.functions.columns import ColumnOrName
from cargolake.llm.support.workers import prepare_workers
from cargolake.llm.toxicity.grammar import CLAUSE_ENDS, MATCHES, Symbol, clause_grammar
from cargolake.llm.toxicity.word_classes import SEED_INSULTS, WORD_CLASSES

THRESHOLD = 0.7

_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[\n.!?;…,:()"“”„«»]""")
_VIOLENCE_WORDS = {
    word for word, symbol in WORD_CLASSES.items() if symbol is Symbol.VIOLENCE
}
_CLAUSE_TYPE = pa.struct({"clause": pa.string(), "weight": pa.float64()})
_ANALYSIS_TYPE = pa.struct({"tokens": pa.int64(), "clauses": pa.list_(_CLAUSE_TYPE)})
_TYPICAL_TOKENS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar-based toxicity classifier. The default lexicon and calibration need no training.

    ``insults`` maps words to a strength from 0 to 1. Other words are matched by prefix against
    ``stems``. ``coefficients`` convert the :meth:`features` of a text into log-odds.
    """

    insults: Mapping[str, float] = field(default_factory=SEED_INSULTS.copy)
    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (1.5, 2.0, 0.0)

    def analyse(self, text: ColumnOrName) -> Column:
        """Return the full text's token count (``tokens``) and matched ``clauses`` with weights."""
        prepare_workers(SparkSession.active())

        @arrow_udf(
            "tokens bigint, clauses array<struct<clause: string, weight: double>>"
        )
        def match_clauses(texts: pa.Array) -> pa.Array:
            tokenized = map(tokens, texts.to_pylist())
            return pa.array(
                [(len(words), [*self._match(words)]) for words in tokenized],
                _ANALYSIS_TYPE,
            )

        return match_clauses(text)

    def features(self, text: ColumnOrName) -> list[Column]:
        """Return the intercept, log total clause weight (null if no match) and log-scaled length."""
        analysis = self.analyse(text)
        total_weight = aggregate(
            analysis.clauses, lit(0.0), lambda acc, x: acc + x.weight
        )
        return [lit(1.0), log(total_weight), log1p(analysis.tokens / _TYPICAL_TOKENS)]

    def score(self, text: ColumnOrName) -> Column:
        """Return the full text's toxicity score from 0 to 1. Null or unmatched text scores 0."""
        terms = zip(self.features(text), self.coefficients, strict=True)
        log_odds = sum(feature * coefficient for feature, coefficient in terms)
        return coalesce(1 / (1 + exp(-log_odds)), lit(0.0))

    def _match(self, words: list[str]) -> Iterator[tuple[str, float]]:
        distinct_words = set(words)
        strengths = self._insults_among(distinct_words)
        if not strengths and _VIOLENCE_WORDS.isdisjoint(distinct_words):
            return
        word_classes = dict.fromkeys(strengths, Symbol.INSULT) | WORD_CLASSES
        symbols = [
            *(word_classes.get(word, Symbol.WORD) for word in words),
            Symbol.LINE_END,
        ]
        clause_start, weight = 0, 0.0
        for index, arc in enumerate(clause_grammar().run(symbols)):
            if arc.output in MATCHES:
                weight += arc.weight * strengths.get(words[index], 1.0)
            elif arc.output in CLAUSE_ENDS:
                if weight:
                    yield " ".join(words[clause_start:index]), weight
                clause_start, weight = index + 1, 0.0

    def _insults_among(self, words: set[str]) -> dict[str, float]:
        stems, strengths = tuple(self.stems), {}
        for word in words:
            if word in self.insults:
                strengths[word] = self.insults[word]
            elif word.startswith(stems, 0, -1):
                strengths[word] = max(
                    self.stems[s] for s in stems if word.startswith(s, 0, -1)
                )
        return {word: strength for word, strength in strengths.items() if strength}


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def tokens(text: str | None) -> list[str]:
    """Tokenize text into the lowercase words and punctuation marks used by the grammar."""
    return _TOKEN_PATTERN.findall((text or "").lower().replace("’", "'"))

"""How often each ordered rewrite rule fires."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lookup import collect_bounded

MAX_RULES = 200_000


class StageRules:
    """Rules of one stage in their order, with an automaton that finds all patterns of a text in one pass."""

    def __init__(self, rules: list[tuple[int, str, str]]):
        self.rules = sorted(r for r in rules if r[1])
        self.automaton = ahocorasick.Automaton()
        for place, (_, pattern, _) in enumerate(self.rules):
            self.automaton.add_word(pattern, (*self.automaton.get(pattern, ()), place))
        if self.rules:
            self.automaton.make_automaton()

    def present(self, text: str) -> set[int]:
        """Places of the rules whose pattern the text contains."""
        return {place for _, places in self.automaton.iter(text) for place in places} if self.rules else set()

    def apply(self, text: str, hits: Counter, texts: Counter, original: Counter) -> None:
        """Count what each rule replaces, in the text that the rules before it left.

        The next rule to fire is the first one after the last that is present,
        so rules that cannot fire are never tried.
        """
        waiting = self.present(text)
        original.update(self.rules[place][0] for place in waiting)
        while waiting:
            place = min(waiting)
            ord_, pattern, replacement = self.rules[place]
            hits[ord_] += text.count(pattern)
            texts[ord_] += 1
            text = text.replace(pattern, replacement)
            waiting = {p for p in self.present(text) if p > place}


def rule_usage(texts: DataFrame, text: str, rules: DataFrame) -> DataFrame:
    """Per rule of (ord, stage, pattern, replacement) what it replaced over all texts.

    Each stage starts from the original text. ``n_hits`` counts occurrences
    replaced, ``n_texts`` the texts they were in, ``n_original`` the texts that
    contain the pattern before any rule. An empty pattern never fires. A null
    text counts as empty.
    """
    by_stage: dict[str, list] = {}
    for r in collect_bounded(rules.select("ord", "stage", "pattern", "replacement"), MAX_RULES):
        by_stage.setdefault(r["stage"], []).append((r["ord"], r["pattern"], r["replacement"]))
    shared = texts.sparkSession.sparkContext.broadcast(list(by_stage.values()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stages = [StageRules(s) for s in shared.value]
        totals = hits, seen, original = Counter(), Counter(), Counter()
        for batch in batches:
            for value in batch["text"]:
                for stage in stages:
                    stage.apply(value, *totals)
        fired = sorted(original.keys() | hits.keys())
        yield pd.DataFrame({"ord": fired, **{name: [c[o] for o in fired] for name, c in
                                             (("n_hits", hits), ("n_texts", seen), ("n_original", original))}}, dtype="int64")

    counted = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        count, "ord long, n_hits long, n_texts long, n_original long").groupBy("ord").agg(
        *[F.sum(c).alias(c) for c in ("n_hits", "n_texts", "n_original")])
    return rules.select("ord", "stage", "pattern").join(counted, "ord", "left").na.fill(0, ["n_hits", "n_texts", "n_original"])

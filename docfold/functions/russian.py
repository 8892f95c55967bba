"""The Snowball Russian stemmer as Spark column expressions.

Russian stemming is suffix removal inside regions of the word, which maps
directly onto end-anchored regular expressions:

* RV is the part after the first vowel; every removal happens inside it.
* R2 starts after vowel, non-vowel, vowel, non-vowel; the derivational
  ending must lie inside it.
* Among the endings of one class the longest wins.  A regex anchored at the
  end and scanned from the left finds the earliest start that reaches the
  end, which is the longest ending.  Endings of "group 1" must follow
  ``а`` or ``я`` inside RV, written as a lookbehind; for these lists no
  longer ending can fail that test where a shorter one would pass, so the
  lookbehind gives the same result as "take the longest, then test".

Step 1 removes a perfective gerund, or else a reflexive ending followed by
an adjectival (adjective plus optional participle), verb or noun ending.
Step 2 removes a final ``и``; step 3 a derivational ``ост``/``ость`` in R2;
step 4 undoubles ``н``, removes a superlative, or removes ``ь``.  Terms
without a Russian vowel are unchanged.  ``ё`` is not folded into ``е``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.porter import fence

V = "аеиоуыэюя"
_v, _nv = f"[{V}]", f"[^{V}]"

# Ending lists of the published algorithm.
PERFECTIVE_GERUND_1 = ["в", "вши", "вшись"]
PERFECTIVE_GERUND_2 = ["ив", "ивши", "ившись", "ыв", "ывши", "ывшись"]
ADJECTIVE = ["ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
             "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею"]
PARTICIPLE_1 = ["ем", "нн", "вш", "ющ", "щ"]
PARTICIPLE_2 = ["ивш", "ывш", "ующ"]
REFLEXIVE = ["ся", "сь"]
VERB_1 = ["ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно"]
VERB_2 = ["ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
          "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю"]
NOUN = ["а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
        "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья",
        "я"]
SUPERLATIVE = ["ейш", "ейше"]
DERIVATIONAL = ["ост", "ость"]


def _alt(words: list[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def _ending(plain: list[str], after_a: list[str] | None = None) -> str:
    parts = []
    if after_a:
        parts.append(f"(?<=[ая])(?:{_alt(after_a)})")
    if plain:
        parts.append(f"(?:{_alt(plain)})")
    return "(?:" + "|".join(parts) + r")\z"


RE_PERFECTIVE = _ending(PERFECTIVE_GERUND_2, PERFECTIVE_GERUND_1)
RE_REFLEXIVE = _ending(REFLEXIVE)
RE_ADJECTIVE = _ending(ADJECTIVE)
RE_PARTICIPLE = _ending(PARTICIPLE_2, PARTICIPLE_1)
RE_VERB = _ending(VERB_2, VERB_1)
RE_NOUN = _ending(NOUN)
RE_SUPERLATIVE = _ending(SUPERLATIVE)
RE_DERIVATIONAL = _ending(DERIVATIONAL)

P, R, P2 = "__rp", "__rr", "__rp2"


def russian_stem(df: DataFrame, term: str, out: str) -> DataFrame:
    """Add column ``out`` holding the Snowball Russian stem of ``term``."""
    t = F.col(term)
    # The part up to the first vowel never changes; a term without a vowel is all prefix.
    pv = F.when(t.rlike(_v), F.regexp_extract(t, f"^{_nv}*{_v}", 0)).otherwise(t)
    r2_prefix = F.regexp_extract(t, f"^{_nv}*{_v}{_v}*{_nv}{_nv}*{_v}{_v}*{_nv}", 0)
    d = (df.withColumn(P, pv)
         .withColumn(R, F.expr(f"substring(`{term}`, length({P}) + 1)"))
         .withColumn(P2, F.when(F.length(r2_prefix) > 0, F.length(r2_prefix)).otherwise(F.length(t))))
    r = F.col(R)

    def strip(rx: str) -> Column:
        return F.regexp_replace(r, rx, "")

    # Step 1.
    d = d.withColumn("__pg", r.rlike(RE_PERFECTIVE))
    d = d.withColumn(R, F.when(F.col("__pg"), strip(RE_PERFECTIVE)).otherwise(strip(RE_REFLEXIVE)))
    adj = r.rlike(RE_ADJECTIVE)
    d = d.withColumn(R, F.when(F.col("__pg"), r)
                     .when(adj, F.regexp_replace(strip(RE_ADJECTIVE), RE_PARTICIPLE, ""))
                     .when(r.rlike(RE_VERB), strip(RE_VERB))
                     .otherwise(strip(RE_NOUN))).drop("__pg")
    # Step 2.
    d = d.withColumn(R, F.regexp_replace(r, r"и\z", ""))
    # Step 3: the derivational ending must start inside R2.
    whole_len = F.length(F.col(P)) + F.length(r)
    der_len = F.length(F.regexp_extract(r, RE_DERIVATIONAL, 0))
    d = d.withColumn(R, F.when((der_len > 0) & (whole_len - der_len >= F.col(P2)), strip(RE_DERIVATIONAL))
                     .otherwise(r))
    # Step 4.
    d = d.withColumn(R, F.when(r.rlike(RE_SUPERLATIVE), F.regexp_replace(strip(RE_SUPERLATIVE), r"нн\z", "н"))
                     .when(r.endswith("нн"), F.regexp_replace(r, r"нн\z", "н"))
                     .when(r.endswith("ь"), F.regexp_replace(r, r"ь\z", ""))
                     .otherwise(r))
    return fence(d, F.concat(F.col(P), r), out, [P, R, P2])

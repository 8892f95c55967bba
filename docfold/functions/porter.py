"""Porter's 1980 English stemmer, as in its author's reference implementation.

The stemmer is a sequence of DataFrame projections, one per step.  Each
step first picks an *action* with a ``CASE`` over ``endswith`` tests: cut
``n`` characters and append a replacement.  A second projection applies it.

Consonants and vowels are tracked as a parallel string of ``0`` and ``1``:
``a e i o u`` are vowels, every other character is a consonant, and ``y``
is a vowel exactly when it follows a consonant.  A character's class
depends only on what precedes it, so the class string of a stem is a prefix
of the word's class string, and no replacement contains ``y``, so the class
string of a replacement is a constant.  The class string is therefore
computed once, with regular expressions, and then maintained by the same
cut-and-append as the word.  The measure *m* of a stem (its number of
vowel-consonant sequences) is ``rlike('10')`` for m > 0 and
``rlike('10.*10')`` for m > 1.

Departures from the published paper that the reference implementation
makes are kept: ``bli`` -> ``ble``, ``logi`` -> ``log``, and words of one or
two letters are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

W, CV, ACT = "__pw", "__pcv", "__pact"

STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
         ("logi", "log")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
         ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
         "ate", "iti", "ous", "ive", "ize"]


def classes(w: Column) -> Column:
    """'1' for a vowel and '0' for a consonant at each position of ``w``."""
    s = F.regexp_replace(F.regexp_replace(w, "[^aeiouy]", "0"), "[aeiou]", "1")
    # A run of y alternates, starting with a vowel after a consonant and with
    # a consonant after a vowel or at the start of the word.
    y = F.regexp_replace(s, "(?<=0(?:yy){0,100})yy", "10")
    y = F.regexp_replace(y, "(?<=(?:^|1)(?:yy){0,100})yy", "01")
    y = F.regexp_replace(y, "(?<=0(?:10){0,100})y", "1")
    y = F.regexp_replace(y, "(?<=(?:^|1)(?:01){0,100})y", "0")
    return F.when(s.contains("y"), y).otherwise(s)


def _const_classes(s: str) -> str:
    return "".join("1" if ch in "aeiou" else "0" for ch in s)


def _act(n: int, repl: str = "") -> Column:
    return F.struct(F.lit(n).alias("n"), F.lit(repl).alias("r"), F.lit(_const_classes(repl)).alias("c"))


NOOP = None  # an action of null leaves the word unchanged


def _stem_cv(n: int) -> Column:
    return F.left(F.col(CV), F.length(F.col(W)) - F.lit(n))


def _m_gt0(cv: Column) -> Column:
    return cv.rlike("10")


def _m_gt1(cv: Column) -> Column:
    return cv.rlike("10.*10")


def _m_eq1(cv: Column) -> Column:
    return _m_gt0(cv) & ~_m_gt1(cv)


def _double_consonant(w: Column, cv: Column) -> Column:
    return (F.length(w) >= 2) & (F.right(w, F.lit(1)) == F.left(F.right(w, F.lit(2)), F.lit(1))) & \
        (F.right(cv, F.lit(1)) == "0")


def _cvc(w: Column, cv: Column) -> Column:
    """The word ends consonant-vowel-consonant, the last not w, x or y."""
    return (F.right(cv, F.lit(3)) == "010") & ~F.right(w, F.lit(1)).isin("w", "x", "y")


def _apply(d: DataFrame, action: Column) -> DataFrame:
    """Project the action, then cut and append on both the word and its class string."""
    d = d.withColumn(ACT, action)
    a, w, cv = F.col(ACT), F.col(W), F.col(CV)
    keep = F.length(w) - a["n"]
    return d.select(*[c for c in d.columns if c not in (W, CV, ACT)],
                    F.when(a.isNull(), w).otherwise(F.concat(F.left(w, keep), a["r"])).alias(W),
                    F.when(a.isNull(), cv).otherwise(F.concat(F.left(cv, keep), a["c"])).alias(CV))


def _first_rule(rules: list[tuple[str, str]], condition) -> Column:
    """The first rule whose suffix ends the word decides; it acts only when ``condition`` holds on its stem."""
    w = F.col(W)
    expr = None
    for suffix, repl in rules:
        acted = F.when(condition(suffix), _act(len(suffix), repl))
        expr = F.when(w.endswith(suffix), acted) if expr is None else expr.when(w.endswith(suffix), acted)
    return expr


def porter_stem(df: DataFrame, term: str, out: str) -> DataFrame:
    """Add column ``out`` holding the Porter stem of ``term``."""
    w, cv = F.col(W), F.col(CV)
    d = df.withColumn(W, F.col(term)).withColumn(CV, classes(F.col(term)))
    # Step 1a: plurals.
    d = _apply(d, F.when(w.endswith("sses") | w.endswith("ies"), _act(2))
               .when(w.endswith("ss"), NOOP).when(w.endswith("s"), _act(1)))
    # Step 1b: -eed, -ed, -ing; a removed -ed/-ing exposes a stem to tidy up.
    ed = w.endswith("ed") & _stem_cv(2).contains("1")
    ing = w.endswith("ing") & _stem_cv(3).contains("1")
    d = d.withColumn("__p1b", ~w.endswith("eed") & (ed | ing))
    d = _apply(d, F.when(w.endswith("eed"), F.when(_m_gt0(_stem_cv(3)), _act(1)))
               .when(ed, _act(2)).when(ing, _act(3)))
    tidy = (F.when(w.endswith("at") | w.endswith("bl") | w.endswith("iz"), _act(0, "e"))
            .when(_double_consonant(w, cv) & ~F.right(w, F.lit(1)).isin("l", "s", "z"), _act(1))
            .when(_m_eq1(cv) & _cvc(w, cv), _act(0, "e")))
    d = _apply(d, F.when(F.col("__p1b"), tidy)).drop("__p1b")
    # Step 1c: terminal y after a stem holding a vowel.
    d = _apply(d, F.when(w.endswith("y") & _stem_cv(1).contains("1"), _act(1, "i")))
    # Steps 2 and 3: double and single suffixes, on stems with m > 0.
    d = _apply(d, _first_rule(STEP2, lambda s: _m_gt0(_stem_cv(len(s)))))
    d = _apply(d, _first_rule(STEP3, lambda s: _m_gt0(_stem_cv(len(s)))))

    # Step 4: remove a suffix from stems with m > 1; -ion only after s or t.
    def cond4(s: str) -> Column:
        ok = _m_gt1(_stem_cv(len(s)))
        if s == "ion":
            ok = ok & F.right(F.left(w, F.length(w) - F.lit(3)), F.lit(1)).isin("s", "t")
        return ok
    d = _apply(d, _first_rule([(s, "") for s in STEP4], cond4))
    # Step 5a: a final e; step 5b: -ll on stems with m > 1.
    s1 = _stem_cv(1)
    drop_e = w.endswith("e") & (_m_gt1(s1) | (_m_eq1(s1) & ~_cvc(F.left(w, F.length(w) - F.lit(1)), s1)))
    d = _apply(d, F.when(drop_e, _act(1)))
    d = _apply(d, F.when(w.endswith("l") & _double_consonant(w, cv) & _m_gt1(cv), _act(1)))
    t = F.col(term)
    return fence(d, F.when(F.length(t) <= 2, t).otherwise(F.col(W)), out, [W, CV])


def fence(d: DataFrame, value: Column, out: str, temp: list[str]) -> DataFrame:
    """Emit ``value`` as column ``out`` through a one-element ``explode``.

    A filter written on the result would otherwise be pushed down through
    every step's projection with each step inlined into the next, which
    grows the expression exponentially.  Predicates are not pushed below a
    generator's output, so the steps stay separate.
    """
    keep = [c for c in d.columns if c not in temp and c != out]
    return d.select(*keep, F.explode(F.array(value)).alias(out))

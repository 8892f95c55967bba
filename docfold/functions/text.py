"""The Russian/English text analyzer as Spark column expressions.

The chain, in order: word tokens, lowercase, English stop words, English
(Porter) stem, possessive ``'s`` removal, Russian stop words, Russian
(Snowball) stem.  Everything here is a built-in expression (regular
expressions, ``CASE``, string functions), so it runs in the JVM with no
Python round trip.

Tokens follow the default word-boundary rules of Unicode UAX #29 closely
enough for letters, digits and the usual mid-word punctuation:

* letters and digits stick together (``R2``), connector punctuation
  (``_``) joins words;
* ``.``, ``'``, ``’``, ``:`` and the like stay inside a word between two
  letters (``U.S.A``, ``Lucas's``);
* ``.``, ``,``, ``;``, ``'`` stay inside a number between two digits
  (``3.14``, ``1,000``);
* ideographs, kana and South-East Asian letters form one-character tokens;
  emoji form their own tokens;
* everything else (spaces, hyphens, dashes, pipes) separates.

A segment longer than 255 characters is cut into pieces of 255.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 255

# ---- tokenizer -------------------------------------------------------------

_EXT = r"[\p{M}\p{Cf}&&[^\x{200B}]]"
_LET = r"[a-zA-Z\x{0430}-\x{044F}\x{0410}-\x{042F}[\p{IsAlphabetic}&&[^\p{M}\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]]"
_DIG = r"[0-9\p{Nd}]"
_KATA = r"\p{IsKatakana}"
_XNL = r"[\p{Pc}\x{202F}]"
_MID_LETTER = r"[:\x{00B7}\x{0387}\x{055F}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}]"
_MID_NUM_LET = r"[.\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}]"
_MID_NUM = r"[,;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE10}\x{FE14}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}]"
_SINGLE = r"[\p{IsIdeographic}\p{IsHiragana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Code points with the Unicode property Emoji, except digits, # and *; other symbols separate words.
_EMOJI_RANGES = (
    "00A9 00AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 23CF 23E9-23F3 23F8-23FA 24C2 25AA-25AB "
    "25B6 25C0 25FB-25FE 2600-2604 260E 2611 2614-2615 2618 261D 2620 2622-2623 2626 262A 262E-262F 2638-263A "
    "2640 2642 2648-2653 265F-2660 2663 2665-2666 2668 267B 267E-267F 2692-2697 2699 269B-269C 26A0-26A1 26A7 "
    "26AA-26AB 26B0-26B1 26BD-26BE 26C4-26C5 26C8 26CE-26CF 26D1 26D3-26D4 26E9-26EA 26F0-26F5 26F7-26FA 26FD "
    "2702 2705 2708-270D 270F 2712 2714 2716 271D 2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 "
    "2763-2764 2795-2797 27A1 27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299 "
    "1F000-1F1E5 1F200-1FAFF")
_EMOJI = "[" + "".join("-".join(rf"\x{{{c}}}" for c in r.split("-")) for r in _EMOJI_RANGES.split()) + "]"
_RI = r"[\x{1F1E6}-\x{1F1FF}]"

# Runs of letters (or digits) with their combining marks are matched possessively, one class test per
# character; a mid-word character joins two runs only when a run of the same kind follows it.
_LET_RUN = rf"{_LET}[{_LET}{_EXT}]*+(?:(?:{_MID_LETTER}|{_MID_NUM_LET}|'){_EXT}*(?={_LET}))?"
_DIG_RUN = rf"{_DIG}[{_DIG}{_EXT}]*+(?:(?:{_MID_NUM}|{_MID_NUM_LET}|'){_EXT}*(?={_DIG}))?"
_XNL_UNIT = rf"{_XNL}{_EXT}*"
# A word holds at least one letter or digit; connector punctuation joins on either side.  A match never
# starts right after connector punctuation (that position is inside a run already tried), which keeps
# long runs of underscores linear.
_WORD = rf"(?<!{_XNL})(?:{_XNL_UNIT})*+(?:{_LET_RUN}|{_DIG_RUN})(?:{_LET_RUN}|{_DIG_RUN}|{_XNL_UNIT})*+"
# Kana, ideographs, South-East Asian letters and emoji all lie above U+00A8; the lookahead lets every
# ASCII separator fail without testing those script properties.
TOKEN_PATTERN = (
    rf"{_WORD}|(?=[^\x{{00}}-\x{{A8}}])(?:(?:{_KATA}{_EXT}*)+|{_SINGLE}{_EXT}*"
    rf"|{_RI}{_RI}|{_EMOJI}{_EXT}*(?:\x{{200D}}{_EMOJI}{_EXT}*)*)"
)
_LONG_RUN = r"[^\s]{%d}" % (MAX_TOKEN_LENGTH + 1)


def word_tokens(text: Column) -> Column:
    """The word tokens of ``text`` as an array, in order; null or empty text gives [].

    Only a text holding a run of more than 255 non-space characters can
    hold a token that must be cut, so only such texts pay for the cut.
    """
    t = F.coalesce(text, F.lit(""))
    raw = F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0)
    long_cut = F.lit(r"(?s).{1,%d}" % MAX_TOKEN_LENGTH)
    cut = F.flatten(F.transform(raw, lambda w: F.when(
        F.length(w) > MAX_TOKEN_LENGTH, F.regexp_extract_all(w, long_cut, 0)).otherwise(F.array(w))))
    return F.when(t.rlike(_LONG_RUN), cut).otherwise(raw)


def lowercase(term: Column) -> Column:
    """Unicode default lowercase mapping (no locale rules)."""
    return F.lower(term)


# ---- stop words ---------------------------------------------------------------

# The search engine's default English stop set (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there "
    "these they this to was will with"
).split()

# The Snowball project's Russian stop-word list, in its published order (159 words).
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне было "
    "вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него до вас "
    "нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть надо ней для мы "
    "тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет ж тогда кто этот "
    "говорил того потому этого какой совсем ним здесь этом один почти мой тем чтобы нее кажется сейчас "
    "были куда зачем сказать всех никогда сегодня можно при наконец два об другой хоть после над больше "
    "тот через эти нас про всего них какая много разве сказала три эту моя впрочем хорошо свою этой "
    "перед иногда лучше чуть том нельзя такой им более всегда конечно всю между"
).split()


def is_english_stop(term: Column) -> Column:
    return term.isin(ENGLISH_STOP_WORDS)


def is_russian_stop(term: Column) -> Column:
    return term.isin(RUSSIAN_STOP_WORDS)


# ---- possessive ---------------------------------------------------------------

def strip_possessive(term: Column) -> Column:
    """Remove one final apostrophe + s (apostrophe U+0027, U+2019 or U+FF07)."""
    return F.regexp_replace(term, r"['\x{2019}\x{FF07}][sS]\z", "")

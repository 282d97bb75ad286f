"""Match texts against the abusive-clause grammar."""

import re
import unicodedata
from collections.abc import Mapping

from moodmill.llm.clause_grammar import Role, build_abuse_grammar
from moodmill.llm.workers import BoundedCache

# Letters with an optional internal apostrophe. Matches identically in Python and, with UNICODE_FLAG, in Java.
TERM_PATTERN = r"[^\W\d_]++(?:['’][^\W\d_]++)?"
UNICODE_FLAG = "(?U)"
STEM_LENGTHS = range(3, 11)

# Closed-class words in English, German, French and Spanish, plus punctuation.
ROLE_WORDS = {
    Role.TARGET: """
        you your yours you're yourself yourselves u ur him her them he she they he's she's they're
        du dich dir dein deine euch toi tu vous ton votre tú usted ustedes vosotros eres""",
    Role.HARM: """
        kill murder hurt beat stab shoot strangle punch destroy burn hang torture
        töte töten schlage schlagen tuer frapper matar golpear""",
    Role.INTENT: "will i'll we'll gonna going want should shall werde werden vais allons voy vamos",
    Role.NEGATION: """
        not no never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't won't wouldn't ain't
        nicht kein keine nie niemals pas jamais nunca jamás""",
    Role.SPEAKER: "i we i've we've ich wir je j'ai yo",
    Role.REPORT: """
        said says told wrote writes called calls shouted yelled claimed quoted posted tweeted
        sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó""",
    Role.QUOTE: '" “ ” „ « »',
    Role.CONTRAST: "but however aber sondern mais pero sino",
    Role.CLAUSE_END: ", ; :",
    Role.SENTENCE_END: ". ! ?",
}

# Each token is encoded as one byte: its role, or INSULT_CODE_OFFSET plus its insult strength quantised to STRENGTH_STEPS.
INSULT_CODE_OFFSET = 128
STRENGTH_STEPS = 127

# Soft hyphens and zero-width characters, which can be used to obfuscate a word.
INVISIBLE_CHARS_PATTERN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
REPEATED_CHARS_PATTERN = re.compile(r"(.)\1{2,}")

# A quote that is not closed within this many tokens is treated as unmatched and ends with its sentence.
QUOTATION_TOKENS = 200


def _one_of(*roles: Role) -> bytes:
    return b"[%s]" % re.escape(bytes(roles))


def _other_than(role: Role) -> bytes:
    return b"[^%s]" % re.escape(bytes([role]))


# Patterns over encoded tokens. Punctuation inside a quotation does not end the enclosing sentence.
QUOTATION_PATTERN = (
    _one_of(Role.QUOTE)
    + _other_than(Role.QUOTE)
    + b"{0,%d}+" % QUOTATION_TOKENS
    + _one_of(Role.QUOTE)
)
SUBJECT_PATTERN = _one_of(Role.WORD, Role.TARGET, Role.SPEAKER) + b"{0,2}"
ATTRIBUTED_QUOTE_PATTERN = re.compile(
    b"(%s)(%s?%s%s)?"
    % (
        QUOTATION_PATTERN,
        _one_of(Role.CLAUSE_END),
        SUBJECT_PATTERN,
        _one_of(Role.REPORT),
    )
)
SENTENCE_PATTERN = re.compile(
    b"(?:%s|%s)++" % (QUOTATION_PATTERN, _other_than(Role.SENTENCE_END))
)


class ClauseMatcher:
    """Finds grammar matches in text, given insult words and stems with strengths from 0 to 1."""

    def __init__(self, words: Mapping[str, float], stems: Mapping[str, float]):
        self.grammar = build_abuse_grammar()
        role_codes = {
            word: int(role)
            for role, role_words in ROLE_WORDS.items()
            for word in role_words.split()
        }
        self._codes = {
            _normalise_text(word): _insult_code(strength)
            for word, strength in words.items()
        } | role_codes
        self._stems = {
            _normalise_text(stem): _insult_code(strength)
            for stem, strength in stems.items()
        }
        self._stem_lengths = sorted({len(stem) for stem in self._stems}, reverse=True)
        punctuation = "".join(
            word for word in role_codes if len(word) == 1 and not word.isalpha()
        )
        self._tokens = re.compile(f"{TERM_PATTERN}|[{re.escape(punctuation)}]")
        self._trigger = re.compile(b"[%c%c-\xff]" % (Role.HARM, INSULT_CODE_OFFSET))
        self._chunks = BoundedCache(self._code_chunk)

    def read(self, text: bytes) -> tuple[int, list[float]]:
        """Return the word count and the total match strength for each entry in ``grammar.readings``.

        Sentences without an insult or harm word cannot match and are skipped.
        A trailing attribution such as "Kim said" is moved before its quotation.
        """
        chunks = text.replace(b"\n", b" . ").split()
        token_codes = b"".join(map(self._chunks.__getitem__, chunks))
        totals = [0.0] * len(self.grammar.readings)
        if self._trigger.search(token_codes):
            for sentence in filter(
                self._trigger.search,
                SENTENCE_PATTERN.findall(
                    ATTRIBUTED_QUOTE_PATTERN.sub(rb"\2\1", token_codes)
                ),
            ):
                state = 0
                for code in sentence:
                    state, reading_id = self.grammar.arcs[state][
                        code if code < INSULT_CODE_OFFSET else Role.INSULT
                    ]
                    if reading_id is not None:
                        totals[reading_id] += (
                            1.0
                            if code < INSULT_CODE_OFFSET
                            else (code - INSULT_CODE_OFFSET) / STRENGTH_STEPS
                        )
        return len(chunks) - text.count(b"\n"), totals

    def _code_chunk(self, chunk: bytes) -> bytes:
        return bytes(
            map(
                self._code,
                self._tokens.findall(_normalise_text(chunk.decode(errors="replace"))),
            )
        )

    def _code(self, token: str) -> int:
        if token in self._codes:
            return self._codes[token]
        for length in self._stem_lengths:
            if token[:length] in self._stems:
                return self._stems[token[:length]]
        if REPEATED_CHARS_PATTERN.search(token):
            return self._code(REPEATED_CHARS_PATTERN.sub(r"\1", token)) or self._code(
                REPEATED_CHARS_PATTERN.sub(r"\1\1", token)
            )
        return Role.WORD


def _normalise_text(text: str) -> str:
    """Lowercase text and undo obfuscation by normalising full-width or styled characters and removing invisible ones."""
    if not text.isascii():
        text = INVISIBLE_CHARS_PATTERN.sub(
            "", unicodedata.normalize("NFKC", text)
        ).replace("’", "'")
    return text.lower()


def _insult_code(strength: float) -> int:
    return INSULT_CODE_OFFSET + round(strength * STRENGTH_STEPS)

"""Synthetic labelled findings to bootstrap the classifier for a corpus that has no labels yet.

Real credentials cannot be shipped, so all examples are generated: random strings formatted as
keys and passwords, and common scanner false positives, each in a realistic context.
"""

import random
import string
import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.llm.secret_candidates import CONTEXT_CHARACTERS, KEY_PREFIXES

NUM_STARTER_FINDINGS = 6000

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits

SECRET_SETTINGS = "password passwd DB_PASSWORD secret client_secret token access_token api_key apiKey auth".split()
HARMLESS_SETTINGS = "sha256 md5 checksum commit revision etag uuid request_id trace order public_key digest".split()
ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ('{} = "', '"'),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("export {}='", "'"),
    ("--{} ", ""),
    ("<{}>", "</"),
    ("{} is ", ""),
)
KEY_HEADERS = (
    "-----BEGIN PRIVATE KEY-----\n",
    "-----BEGIN PRIVATE KEY-----\\n",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n",
    "DEK-Info: AES-128-CBC,{}\n\n",
)
PATHS = (
    ".env",
    "config/settings.yaml",
    "deploy/app.ini",
    "src/client.py",
    "web",
    "forum",
    "",
)
SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/test_login.py",
    "examples/demo.js",
    "package-lock.json",
)

Finding = tuple[str, str, str]


def generate_starter_findings(
    spark: SparkSession,
    dictionary: Collection[str],
    count: int = NUM_STARTER_FINDINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``count`` rows of ``before, value, after, path, is_secret``, half of which are secrets."""
    generator = _FindingGenerator(sorted(dictionary), seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding(i % 2 == 0) for i in range(count)])
    )


class _FindingGenerator:
    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def finding(self, is_secret: bool) -> dict:
        secret_factories = (
            lambda: self._assigned(SECRET_SETTINGS, self._service_key()),
            lambda: self._assigned(SECRET_SETTINGS, self._random_key()),
            lambda: self._assigned(SECRET_SETTINGS, self._characters(HEX, 10, 64)),
            lambda: self._assigned(SECRET_SETTINGS, self._password()),
            lambda: ("", self._service_key(), ""),
            lambda: ("", self._cloud_key_id(), ""),
            lambda: (
                self._random.choice(("id ", "access_key_id=")),
                self._cloud_key_id(),
                "",
            ),
            lambda: self._after_user(self._any(self._password, self._random_key)),
            lambda: ("Authorization: Bearer ", self._random_key(), ""),
            self._private_key,
        )
        false_positive_factories = (
            lambda: self._assigned(SECRET_SETTINGS, self._placeholder()),
            lambda: self._assigned(SECRET_SETTINGS, self._identifier(1)),
            lambda: self._assigned(
                HARMLESS_SETTINGS, self._any(self._public_number, self._random_key)
            ),
            lambda: (
                f"{self._random.choice(HARMLESS_SETTINGS)} ",
                self._public_number(),
                "",
            ),
            lambda: ("", self._public_number(), ""),
            lambda: ("", self._identifier(3), ""),
            lambda: ("", self._foreign_word(), ""),
            lambda: ("", self._random.choice(KEY_PREFIXES) + self._placeholder(), ""),
            lambda: self._after_user(self._placeholder()),
        )
        before, value, after = self._any(
            *(secret_factories if is_secret else false_positive_factories)
        )
        use_sample_path = self._random.random() < (0.15 if is_secret else 0.3)
        return {
            "before": f"{self._prose(0, 6)} {before}"[-CONTEXT_CHARACTERS:],
            "value": value,
            "after": f"{after} {self._prose(0, 6)}"[:CONTEXT_CHARACTERS],
            "path": self._random.choice(SAMPLE_PATHS if use_sample_path else PATHS),
            "is_secret": is_secret,
        }

    def _any(self, *factories):
        return self._random.choice(factories)()

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _assigned(self, names: list[str], value: str) -> Finding:
        before, after = self._random.choice(ASSIGNMENT_TEMPLATES)
        return before.format(self._random.choice(names)), value, after

    def _after_user(self, value: str) -> Finding:
        user = self._prose(1, 1)
        host = f"{self._prose(1, 1)}.invalid"
        contexts = (f"postgres://{user}:", f"@{host}/db"), (
            f"curl -u {user}:",
            f" https://{host}",
        )
        before, after = self._random.choice(contexts)
        return before, value, after

    def _private_key(self) -> Finding:
        header = self._random.choice(KEY_HEADERS).format(
            self._characters(HEX, 16, 32).upper()
        )
        return header, self._characters(BASE62 + "+/", 64, 600), "\n-----END"

    def _cloud_key_id(self) -> str:
        # Oversample the rare ids with no digits, since they are the hardest to tell from all-caps words.
        alphabet = string.ascii_uppercase + self._random.choice(
            ("234567", "234567", "")
        )
        return self._random.choice(KEY_PREFIXES[:2]) + self._characters(
            alphabet, 16, 16
        )

    def _service_key(self) -> str:
        return self._random.choice(KEY_PREFIXES) + self._characters(BASE62, 20, 60)

    def _random_key(self) -> str:
        alphabets = (
            HEX,
            BASE62,
            BASE62 + "+/",
            BASE62 + "-_",
            string.ascii_lowercase + string.digits,
        )
        return self._characters(self._random.choice(alphabets), 12, 64)

    def _password(self) -> str:
        return self._any(
            lambda: self._characters(BASE62, 1, 1)
            + self._characters(BASE62 + "!#&*?,;", 7, 19),
            lambda: self._prose(1, 1).title()
            + self._characters(string.digits, 2, 4)
            + self._characters("!#?", 0, 1),
        )

    def _placeholder(self) -> str:
        name = self._random.choice(SECRET_SETTINGS)
        masks = [mask * self._random.randint(8, 32) for mask in "xX*0"]
        named_placeholders = [
            f"your_{name}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"EXAMPLE_{name.upper()}",
        ]
        references = [f"os.environ[{name}]", f"settings.{name}"]
        return self._random.choice(
            [*masks, *named_placeholders, *references, "changeme", "[REDACTED]"]
        )

    def _identifier(self, min_words: int) -> str:
        words = self._prose(min_words, min_words + 2)
        styles = [
            words.title().replace(" ", ""),
            words.upper().replace(" ", "_"),
            words.upper().replace(" ", ""),
        ]
        return self._random.choice(
            [*styles, *(words.replace(" ", separator) for separator in "_-/")]
        )

    def _public_number(self) -> str:
        length = self._random.choice((16, 32, 40, 64))
        return self._any(
            lambda: self._characters(HEX, length, length),
            lambda: self._characters(string.digits, 16, 22),
            lambda: str(uuid.UUID(int=self._random.getrandbits(128))),
        )

    def _foreign_word(self) -> str:
        word = "".join(
            part[: self._random.randint(2, 3)] for part in self._prose(8, 11).split()
        )
        split = self._random.choice((2, self._random.randrange(len(word)), len(word)))
        return self._random.choice(
            (word[:split].upper() + word[split:], word[:split] + word[split:].title())
        )

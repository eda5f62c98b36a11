"""Small synthetic test corpora, including deliberate edge cases."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    " leading and  doubled spaces \n",
    "it's 3.14, isn't it?!\nYes:\r\n\tno.",
    "no\u00a0break \u00a0 \u2028wide\u3000 space \u0085 \x1c\x00 ends\n ",
    "Été à l'œil é é, naïve e\u0301 日本語のテキスト 🏡🏡 \U0001d538\U00013000\U00013001",
    "before  <|endoftext|> after\n\n <|endoftext|><s> </s> <unk> <0x41>",
    "z" * 5000,
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    *"key row document digest count first lane position number node bytes keys group".split(),
    *"score vector marked split size cell hash draw place".split(),
    "odd.name",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ru ten sha bor vi ne dul"
) -> str:
    """Generate a text of random pseudo-words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate short random strings of letters, whitespace, punctuation and special tokens."""
    rng = random.Random(seed)
    fragments = [
        *"  \n\t\r.,!?'sdt aeb1<|é\u00a0\u2003\u3000日🏡",
        "<|endoftext|>",
        "the",
        "'ll",
        "ing",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)

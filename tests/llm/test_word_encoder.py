"""Texts encoded word by word against the tokenizers library, which encodes them whole."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from phrasemill.llm.bpe import vocabulary_text
from phrasemill.llm.token_files import END_OF_DOCUMENT, WordEncoder


def test_letters_of_every_kind_encode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder, rng = Tokenizer.from_file(path), WordEncoder(vocabulary_text(path)), random.Random(4)
    latin = [chr(c) for c in range(0x41, 0x370) if chr(c).isalpha()]
    other = [*"ΣςσΑЖж漢字ـשǅẞKÅ'’.,!-_09٣²", "́", " ", "ﬁ"]
    # Made-up texts of mixed scripts.
    letters = [*latin * 3, *other * 5, *" " * 300]
    texts = [*latin, *("".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(2000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT], ascii(text)

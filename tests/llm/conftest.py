import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from storylink.llm.plans import TOKENIZER_FILE


@pytest.fixture(scope="session")
def toy_tokenizer(tmp_path_factory) -> str:
    """Return the path to a small byte-level BPE tokenizer whose merges span tricky boundaries."""
    merges = [
        ("Ġ", "w"),
        ("Ġ", "Ġ"),
        ("Ċ", "Ċ"),
        ("Ċ", "Ġ"),
        (".", "."),
        ("'", "s"),
        ("a", "."),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|endoftext|>"])
    path = tmp_path_factory.mktemp("tokenizer") / TOKENIZER_FILE
    tokenizer.save(str(path))
    return str(path)

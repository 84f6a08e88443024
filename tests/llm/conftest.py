from __future__ import annotations

import pytest

from basketline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from basketline.llm.tables import resolve_tokenizer_path


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer_path(request) -> str:
    return resolve_tokenizer_path(request.param)

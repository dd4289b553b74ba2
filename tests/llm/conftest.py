"""What the tests of the corpus operators share."""

import pytest

from tillroll.llm.corpus import _TEXT_SETTINGS


@pytest.fixture(autouse=True)
def text_settings(settings) -> None:
    """Apply the settings for texts to these tests alone."""
    settings(_TEXT_SETTINGS)

"""Tests for the corpus operators. All test texts are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.support")

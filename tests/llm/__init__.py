"""Tests for the corpus operators. All texts, pages and vectors that they build are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.support")

"""Library tests. Enables pytest assertion rewriting for the comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.compare")

"""Validate a plan's output against the reference model function of the same name."""

from tests.model import (
    engagement,
    enrichment,
    exports,
    inactivity,
    quality,
    transforms,
    typed,
)
from tests.model.estimates import CHECKS
from tests.model.tables import load
from tests.support import assert_rows_equal

_MODULES = (engagement, enrichment, exports, inactivity, quality, transforms, typed)


def assert_matches_model(plan_name, data_dir, rows):
    tables = load(data_dir)
    assert rows or not tables.logs, "the tables do not exercise this plan"
    if plan_name in CHECKS:
        CHECKS[plan_name](tables, rows)
    else:
        (model,) = (
            getattr(module, plan_name)
            for module in _MODULES
            if hasattr(module, plan_name)
        )
        assert_rows_equal(rows, model(tables))

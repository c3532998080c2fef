"""Every job that has a SQL statement of its result gives the same rows as
DuckDB running that statement over the same files (tables with nulls,
repeated rows and repeated keys, and the smallest generated scale)."""

import importlib

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = ["clicks", "lateness", "scores", "students", "text", "logins", "orders", "actions",
           "correlate", "routing", "streams"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"tempora.plans.{mod_name}")
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                fn = const[:-4].lower()
                if hasattr(mod, fn) and not fn.startswith("stream_"):
                    out.append(pytest.param(mod_name, fn, const, id=f"{mod_name}.{fn}"))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("mod_name,fn,const", _cases())
def test_job_matches_sql(spark, folder, mod_name, fn, const):
    mod = importlib.import_module(f"tempora.plans.{mod_name}")
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(getattr(mod, fn)(spark, data_dir), getattr(mod, const), data_dir)

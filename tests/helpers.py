import datetime as dt
import math


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(t):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in t)


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=_sort_key)


def spark_rows(df, columns):
    return rows_of(tuple(r[c] for c in columns) for r in df.collect())


def close(a, b):
    """Rows equal, floats within a relative 1e-9."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True

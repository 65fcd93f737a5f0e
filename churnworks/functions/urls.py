"""URL rewriting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_url_host(url: Column, base_url: str) -> Column:
    """Replace every `http(s)://host/` in `url` with `base_url`, including in the query string."""
    replacement = re.sub(r"[\\$]", r"\\\g<0>", base_url)
    return F.regexp_replace(url, r"https?://[^/\n]*/", replacement)


def extract_url_path(url: Column) -> Column:
    """Return the URL path without scheme, host, query or fragment, or `/` if it is empty."""
    path = F.regexp_extract(url, r"^(?i:https?://[^/?#]*)?([^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)

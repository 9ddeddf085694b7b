"""URL canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

# Captures scheme, userinfo, host with port, path and query; the fragment is not captured.
_URL_PARTS_PATTERN = (
    r"^<?([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*)"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL by lowercasing the scheme and host and sorting the query parameters.

    The fragment, userinfo, default port and tracking parameters are removed, and an empty path
    becomes ``/``. Strings that do not match ``scheme://host`` are only trimmed.
    """
    url = trim(url)
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 3, 4, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, regexp_replace(path, "^$", "/"))
    return when(
        url.rlike(_URL_PARTS_PATTERN), concat_ws("?", base_url, query)
    ).otherwise(url)

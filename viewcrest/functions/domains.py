"""Parse domain codes: a language, then an optional `.m` (mobile) and an optional sister project."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, overlay, substr, substring_index, when

_MOBILE_SUFFIX = ".m"


def is_mobile(domain_code: Column) -> Column:
    """Check whether the second segment of the domain code is exactly `m`."""
    return substring_index(domain_code, ".", 2).endswith(_MOBILE_SUFFIX)


def site_of(domain_code: Column) -> Column:
    """Strip the mobile segment, so `kelu.m.d` and `kelu.d` both map to the site `kelu.d`."""
    suffix_pos = length(language_of(domain_code)) + 1
    desktop_code = overlay(domain_code, lit(""), suffix_pos, len(_MOBILE_SUFFIX))
    return when(is_mobile(domain_code), desktop_code).otherwise(domain_code)


def language_of(domain_code: Column) -> Column:
    """Extract the language, which is the first segment of the domain code."""
    return substring_index(domain_code, ".", 1)


def project_of(domain_code: Column) -> Column:
    """Extract the project after the language and mobile segments; empty for the main project."""
    return substr(site_of(domain_code), length(language_of(domain_code)) + 2)

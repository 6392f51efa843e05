"""Text folding and the hash keys of the star schema.

Text compares without case and without trailing blanks, so every group,
join and filter on text goes through ``fold``. Dimension keys are MD5 digests
of folded text, shown as GUIDs whose first three groups have their bytes
reversed (the little-endian GUID layout).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MD5 hex digest (32 chars) -> GUID text: bytes 1-4, 5-6 and 7-8 reversed.
_GUID_PATTERN = "^(.{2})(.{2})(.{2})(.{2})(.{2})(.{2})(.{2})(.{2})(.{4})(.{12})$"
_GUID_LAYOUT = "$4$3$2$1-$6$5-$8$7-$9-$10"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Lower case after removing trailing blanks: the comparison form of text."""
    return F.lower(F.rtrim(_col(c)))


def guid_from_hex(hex_digest) -> Column:
    """Format a 32-character hex digest as upper-case GUID text."""
    return F.regexp_replace(F.upper(_col(hex_digest)), _GUID_PATTERN, _GUID_LAYOUT)


def meter_key(category, subcategory, name) -> Column:
    """NewMeterId: GUID of the UTF-8 MD5 of folded category:subcategory:name."""
    text = F.concat(fold(category), F.lit(":"), fold(subcategory), F.lit(":"), fold(name))
    return guid_from_hex(F.md5(text))


def resource_group_key(department_id, account_id, subscription_guid, resource_group) -> Column:
    """ResourceGroupId: GUID of the UTF-8 MD5 of dept:account:GUID:folded group."""
    text = F.concat(
        _col(department_id).cast("string"), F.lit(":"),
        _col(account_id).cast("string"), F.lit(":"),
        F.upper(_col(subscription_guid)), F.lit(":"),
        fold(resource_group),
    )
    return guid_from_hex(F.md5(text))


def tag_key(name, value) -> Column:
    """TagNameValueId: GUID of the MD5 of folded name:value as UTF-16LE bytes."""
    text = F.concat(fold(name), F.lit(":"), fold(value))
    return guid_from_hex(F.md5(F.encode(text, "UTF-16LE")))


def resource_name(instance_id) -> Column:
    """Text after the last '/', or all of it when there is none."""
    return F.substring_index(_col(instance_id), "/", -1)


def subscription_label(name, guid) -> Column:
    """SubscriptionNameId: 'name (guid)', which keeps same-named subscriptions apart."""
    return F.concat(_col(name), F.lit(" ("), _col(guid), F.lit(")"))


def record_key(*parts) -> Column:
    """A reproducible GUID for a new record from the columns that identify its source line."""
    text = F.concat_ws(":", F.lit("usage-line"), *[_col(p).cast("string") for p in parts])
    return guid_from_hex(F.md5(text))

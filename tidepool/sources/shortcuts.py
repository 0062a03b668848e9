"""Shortcut kinds and their locations.

A shortcut definition names a storage kind and a folder URI. File-based kinds
become a URI that Spark reads through a Hadoop file system; the remote schemes
need their connector on the classpath and credentials in the Spark
configuration, which belong to the deployment, not to this library. Service
kinds have no file protocol and cannot be attached.
"""

from __future__ import annotations

from collections.abc import Mapping

from tidepool.catalog import SHORTCUT_FORMATS, LakehouseError

# Storage kinds that are folders of files, and the URI schemes each accepts.
FILE_KINDS = {
    "internal": ("file", "hdfs", "abfss", "s3a", "gs", "wasbs", ""),
    "datalake": ("abfss",),
    "s3": ("s3a",),
    "s3_compatible": ("s3a",),
    "gcs": ("gs",),
    "blob": ("wasbs",),
}
# Kinds whose files sit in a remote object store.
REMOTE_KINDS = ("datalake", "s3", "s3_compatible", "gcs", "blob")
# Service sources: no file protocol, so nothing can be read in place.
SERVICE_KINDS = ("crm_export", "doc_share")


class UnsupportedShortcutError(LakehouseError):
    """The definition names a kind, scheme or format that cannot be attached."""


def check_format(fmt: str | None) -> str:
    """Normalize a declared format (trimmed, lower-cased) and refuse unknown ones."""
    norm = (fmt or "").strip().lower()
    if norm not in SHORTCUT_FORMATS:
        raise UnsupportedShortcutError(
            f"format {fmt!r} is not one of {', '.join(SHORTCUT_FORMATS)}"
        )
    return norm


def uri_scheme(uri: str) -> str:
    head, sep, _ = uri.partition("://")
    if sep:
        return head.lower()
    head, sep, _ = uri.partition(":")
    return head.lower() if sep and "/" not in head else ""


def folder_uri(kind: str, target_uri: str) -> str:
    """The folder Spark reads for a definition, with one trailing slash.

    Service kinds and schemes that do not fit the kind are refused.
    """
    if kind in SERVICE_KINDS:
        raise UnsupportedShortcutError(
            f"kind {kind!r} is a service source with no file protocol; export its data "
            "to files and attach that folder instead"
        )
    if kind not in FILE_KINDS:
        raise UnsupportedShortcutError(f"unknown shortcut kind {kind!r}")
    scheme = uri_scheme(target_uri)
    if scheme not in FILE_KINDS[kind]:
        raise UnsupportedShortcutError(
            f"URI {target_uri!r} has scheme {scheme or 'none'!r}, which kind {kind!r} does not use"
        )
    return target_uri.rstrip("/") + "/"


def reader_options(kind: str, options: Mapping[str, str] | None) -> dict[str, str]:
    """Reader options to store with the shortcut.

    File-system settings (``fs.*``, such as the endpoint of an S3-compatible
    store) are passed through: Spark hands data source options that start
    with ``fs.`` to the Hadoop configuration of the scan.
    """
    opts = {str(k): str(v) for k, v in (options or {}).items() if v is not None}
    if kind == "s3_compatible" and "fs.s3a.endpoint" not in opts:
        raise UnsupportedShortcutError("an s3_compatible shortcut needs the fs.s3a.endpoint option")
    return opts

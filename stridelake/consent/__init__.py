"""Consent management: history, change detection, audits and data erasure."""

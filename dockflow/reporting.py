"""Structured logging of job metrics."""

import json
import logging

LOG = logging.getLogger("dockflow")


def report(subject: str, **figures: object) -> None:
    """Log named metrics on one line; handlers can read the raw values from ``record.figures``."""
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    LOG.info("%s: %s", subject, payload, extra={"subject": subject, "figures": figures})

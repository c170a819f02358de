"""Keep a firm's records consistent across the countries that share its web domain."""

from samefirm.policy import Policy

__all__ = ["Policy"]

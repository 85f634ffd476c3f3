"""Column expressions shared by the operators."""

from equitas.functions import labels, numeric, text

__all__ = ["labels", "numeric", "text"]

"""Stateless DataFrame operators for any panel, parameterised by column name."""

"""Balances and default risk by the credit products that customers hold."""

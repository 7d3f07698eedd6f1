"""Reports on the balance distribution and default risk by balance."""

"""Reports that combine and subtotal facts without double counting."""

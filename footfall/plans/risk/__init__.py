"""Risk detection for fraudulent orders, unpaid orders and account attacks."""

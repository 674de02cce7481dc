"""Business reports on sales, buyers, products, payments, deliveries and weather."""

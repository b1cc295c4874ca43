"""Transform raw quotes into validated current prices and historical price ranges."""

FROM ($offered_orders) o ANTI JOIN f_order f ON $same_order

"""Two small synthetic datasets whose expected results were computed by hand."""

# Journeys of four, one and two clicks; user 1 converts twice; campaign 30 never converts. The last
# three rows are an impression and two invalid rows that staging drops.
AD_EVENTS = """
    uid,timestamp,campaign,click,conversion,conversion_id,conversion_timestamp,click_pos,click_nb,cost
    1,100,10,1,1,501,1000,1,4,1.00
    1,200,20,1,1,501,1000,2,4,2.00
    1,300,9,1,1,501,1000,3,4,0.50
    1,400,20,1,1,501,1000,4,4,1.50
    1,2000,20,1,1,502,2500,1,1,3.00
    2,150,10,1,1,503,900,1,2,1.01
    2,450,9,1,1,503,900,2,2,
    3,500,10,1,0,-1,-1,-1,-1,4.00
    3,600,30,1,,-1,-1,-1,-1,0.25
    2,50,10,0,1,503,900,-1,-1,0.10
    ,700,10,1,0,-1,-1,-1,-1,9.00
    4,,10,1,0,-1,-1,-1,-1,9.00
"""

# Deal m9 has no lead and m4 was won before its first contact. Sellers s1 and s6 are also customers.
COMMERCE = {
    "qualified_leads": """
        mql_id,first_contact_date,origin
        m1,2018-01-01," Paid_Search "
        m2,2018-01-05,paid_search
        m3,2018-01-07,paid_search
        m4,2018-02-03,social
        m5,2018-02-10,email
        m6,2018-03-01,
        ,2018-03-02,referral
    """,
    "closed_leads": """
        mql_id,seller_id,won_date,declared_product_catalog_size,declared_monthly_revenue
        m1,s1,2018-01-11 19:58:54,12.0,1000.00
        m2,s2,2018-01-20 08:00:00,,
        m4,s4,2018-02-01 10:00:00,,500.00
        m6,s6,2018-03-31 12:00:00,,200.00
        m9,s9,2018-04-01 09:00:00,,50.00
    """,
    "shop_orders": """
        order_id,customer_id,order_status,order_purchase_timestamp
        o1,s1," Delivered ",2018-05-01 10:00:00
        o2,c2,delivered,2018-05-02 23:59:59
        o3,s1,,2018-05-03 00:00:00
        o4,s6,delivered,2018-05-04 12:00:00
    """,
    "order_payments": """
        order_id,payment_sequential,payment_type,payment_value
        o1,1,credit_card,80.00
        o1,2," Voucher ",30.00
        o2,1,boleto,55.00
        o4,1,credit_card,20.00
        o4,2,voucher,
    """,
    "order_items": """
        order_id,order_item_id,seller_id,price,freight_value
        o1,1,s2,60.00,5.00
        o1,2,s4,40.00,5.00
        o2,1,s2,55.00,
    """,
}
